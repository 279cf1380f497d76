import pytest

from curbledger.cli import main, discover_queries
from curbledger.definitions import load_sql_definition
from tests.support import (
    assert_matches_sql,
    make_raw_df,
    make_request,
    update,
    make_updates_df,
    values,
)


def make_workspace_args(workspace):
    return ["--root", workspace.root, "--namespace", workspace.namespace]


def assert_main_table_published(workspace, data_dir):
    table = workspace.spark.table(workspace.table_name("requests"))
    assert_matches_sql(table, load_sql_definition("main_table_from_feed"), data_dir)


def test_refresh(workspace, odd_dir):
    feed_args = ["--archive", odd_dir, "--page-size", "7"]
    main(["refresh", *make_workspace_args(workspace), *feed_args, "--rules", odd_dir])
    assert_main_table_published(workspace, odd_dir)


def test_each_stage_runs_as_separate_command(workspace, odd_dir, capsys):
    with pytest.raises(ValueError, match="sr_location_map_page"):
        main(
            [
                "ingest",
                *make_workspace_args(workspace),
                "--archive",
                odd_dir,
                "--require-fields",
            ]
        )
    main(["ingest", *make_workspace_args(workspace), "--archive", odd_dir])
    main(
        ["curate", *make_workspace_args(workspace), "--rules", odd_dir, "--files", "1"]
    )
    main(["stage-folder", *make_workspace_args(workspace)])
    assert capsys.readouterr().out == f"{workspace.root}/stage/load-00000001\n"
    main(["publish", *make_workspace_args(workspace)])
    main(["compact", *make_workspace_args(workspace), "--max-rows-per-file", "5"])
    assert_main_table_published(workspace, odd_dir)


def test_reconcile_detects_skipped_stage_and_unused_lists_old_loads(
    workspace, odd_dir, capsys
):
    lenient_args = [*make_workspace_args(workspace), "--rules", odd_dir, "--gentle"]
    main(
        [
            "refresh",
            *make_workspace_args(workspace),
            "--archive",
            odd_dir,
            "--rules",
            odd_dir,
        ]
    )
    with pytest.raises(SystemExit, match="stage_matches_raw=False"):
        main(["reconcile", *lenient_args])
    main(["curate", *lenient_args])
    with pytest.raises(SystemExit, match="main_matches_stage=False"):
        main(["reconcile", *lenient_args])
    main(["publish", *make_workspace_args(workspace)])
    main(["reconcile", *lenient_args])
    main(["publish", *make_workspace_args(workspace)])
    main(["unused", *make_workspace_args(workspace)])
    assert [line.split("/")[-2] for line in capsys.readouterr().out.split()] == [
        "stage",
        "main",
    ]


def test_stream_resumes_with_empty_catalog(spark, workspace, odd_dir, capsys):
    inbox = workspace.folder("inbox")
    table = f"{workspace.namespace}_updates_to_main.requests"
    command = [
        "stream",
        "updates-to-main",
        *make_workspace_args(workspace),
        "--inbox",
        inbox,
        "--rules",
        odd_dir,
    ]
    make_raw_df(spark, make_request(request_id="0")).write.parquet(
        workspace.folder("extract")
    )
    for update_id, options in enumerate(
        [["--start-from", workspace.folder("extract")], []], start=1
    ):
        make_updates_df(
            spark, update(update_id, request_id=str(update_id))
        ).write.parquet(inbox, "append")
        spark.sql(f"DROP DATABASE IF EXISTS {table.partition('.')[0]} CASCADE")
        main([*command, *options])
    assert values(spark.table(table), "request_id") == ["0", "1", "2"]
    main(["unused", *make_workspace_args(workspace), "--stream", "updates-to-main"])
    assert [line.split("/")[-2] for line in capsys.readouterr().out.split()] == ["main"]


def test_query_writes_to_output_path(spark, workspace, odd_dir):
    main(["query", "place_rollup", "--data", odd_dir, "--output", workspace.root])
    assert_matches_sql(
        spark.read.parquet(workspace.root), load_sql_definition("place_levels"), odd_dir
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
