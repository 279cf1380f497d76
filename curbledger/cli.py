"""Run the weekly load, one of its stages, a streaming job or a named query."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from curbledger.dataset import Dataset
from curbledger.history import queries as history
from curbledger.models import queries as models
from curbledger.operators.curate import (
    LENIENT_CURATION,
    STANDARD_CURATION,
    CurationRules,
)
from curbledger.operators.lookup import InlineLookup
from curbledger.plans import queries as loads
from curbledger.plans import steps
from curbledger.plans.compact import MAX_ROWS_PER_FILE, compact
from curbledger.plans.ingest import ingest
from curbledger.plans.landing import ExtractOptions
from curbledger.plans.layout import Layout
from curbledger.plans.publish import publish
from curbledger.plans.reconcile import reconcile
from curbledger.plans.refresh import STAGE_RETRY, full_refresh
from curbledger.plans.stage import build_stage
from curbledger.quality import queries as quality
from curbledger.reports import queries as reports
from curbledger.retry import RetryPolicy
from curbledger.schemas import REQUIRED_FIELDS
from curbledger.session import start_session
from curbledger.sinks.folders import write_folder
from curbledger.sources.endpoints import Endpoint, HttpEndpoint
from curbledger.sources.paged import PagingOptions
from curbledger.sources.zones import read_raw
from curbledger.spatial import queries as spatial
from curbledger.storage import Workspace, temporary_folder, temporary_tables
from curbledger.streaming import current, feed, lateness, overdue, redeliveries
from curbledger.streaming import queries as streaming
from curbledger.streaming.job import StreamJob, read_inbox

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (loads, quality, history, reports, spatial, models, streaming, steps)

STREAM_JOBS: dict[str, Callable[[Workspace, CurationRules], StreamJob]] = {
    "feed-to-main": feed.FeedToMain,
    "updates-to-main": current.LiveMainTable,
    "monthly-summary": current.LiveMonthlySummary,
    "current-requests": lambda workspace, _: current.LiveRequests(workspace),
    "drop-redeliveries": lambda workspace, _: redeliveries.RedeliveryDeduplicator(
        workspace
    ),
    "surge-windows": lambda workspace, _: redeliveries.SlidingWindowCounts(workspace),
    "late-updates": lambda workspace, _: lateness.LateUpdateRouter(workspace),
    "overdue-alerts": lambda workspace, rules: overdue.OverdueAlerts(
        workspace, rules.statuses
    ),
}


def discover_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions that have a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def add_query_arguments(
    parser: argparse.ArgumentParser, queries: dict[str, Query]
) -> None:
    parser.set_defaults(queries=queries)
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", help="new folder for the result; else a preview is printed"
    )


def run_query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    spark = start_session()
    with temporary_tables(spark):
        result = options.queries[options.name](spark, options.data)
        if options.output:
            write_folder(result, options.output)
        else:
            result.show()


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _refresh(options: argparse.Namespace) -> None:
    """Run ingest, curate and publish in sequence, with retries."""
    spark = start_session()
    full_refresh(
        _build_endpoint(spark, options),
        _build_layout(spark, options),
        Dataset(spark, options.rules).rules,
        _build_extract_options(options),
        options.curation,
        RetryPolicy(STAGE_RETRY.attempts, options.retry_delay),
    )


def _ingest(options: argparse.Namespace) -> None:
    """Replace the raw zone with a full extract of the feed."""
    spark = start_session()
    endpoint = _build_endpoint(spark, options)
    layout = _build_layout(spark, options)
    with temporary_folder(spark, "landing") as temp_dir:
        landing_dir = options.landing or temp_dir
        ingest(
            endpoint,
            landing_dir,
            layout.raw,
            layout.quarantine,
            _build_extract_options(options),
        )


def _curate(options: argparse.Namespace) -> None:
    """Replace the stage zone with curated data from the raw zone."""
    spark = start_session()
    layout = _build_layout(spark, options)
    rules = Dataset(spark, options.rules).rules
    build_stage(
        layout.raw.current(), layout.stage, rules, options.curation, options.files
    )


def _publish(options: argparse.Namespace) -> None:
    """Rebuild the main table from the stage zone."""
    layout = _build_layout(start_session(), options)
    publish(layout.stage.current(), layout.stage_table, layout.main)


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in the main table and list the rewritten month partitions."""
    for month in compact(
        _build_layout(start_session(), options).main, options.max_rows_per_file
    ):
        print(month)


def _print_stage_folder(options: argparse.Namespace) -> None:
    """Print the folder that holds the current stage files."""
    print(_build_layout(start_session(), options).stage.current())


def _reconcile(options: argparse.Namespace) -> None:
    """Reconcile the raw zone, stage zone and main table, failing on any mismatch."""
    spark = start_session()
    layout = _build_layout(spark, options)
    rules = Dataset(spark, options.rules).rules
    report = reconcile(layout, rules, options.curation)
    mismatched_months = report.filter(
        "NOT (stage_matches_raw AND main_matches_stage)"
    ).collect()
    if mismatched_months:
        raise SystemExit(
            "\n".join(["the stages disagree:", *map(str, mismatched_months)])
        )


def _list_unused_folders(options: argparse.Namespace) -> None:
    """List folders from superseded and failed loads that can be expired."""
    spark = start_session()
    if options.name:
        empty_rules = CurationRules(*[InlineLookup({})] * 3)
        folders = _build_stream_job(spark, options, empty_rules).unused_folders()
    else:
        folders = _build_layout(spark, options).unused_loads()
    for folder in folders:
        print(folder)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    spark = start_session()
    job = _build_stream_job(spark, options, Dataset(spark, options.rules).rules)
    if options.start_from:
        if not isinstance(job, current.LiveMainTable):
            raise SystemExit("only updates-to-main can start from an extract")
        job.start_from(read_raw(spark, options.start_from))
    input_stream = read_inbox(spark, options.inbox, job.input_schema)
    job.start(input_stream, options.interval).awaitTermination()


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _build_layout(spark: SparkSession, options: argparse.Namespace) -> Layout:
    return Layout.within(Workspace(spark, options.root, options.namespace))


def _build_stream_job(
    spark: SparkSession, options: argparse.Namespace, rules: CurationRules
) -> StreamJob:
    name = options.name.replace("-", "_")
    workspace = Workspace(
        spark, f"{options.root}/streams/{name}", f"{options.namespace}_{name}"
    )
    return STREAM_JOBS[options.name](workspace, rules)


def _build_endpoint(spark: SparkSession, options: argparse.Namespace) -> Endpoint:
    if options.archive:
        return loads.create_archive_endpoint(Dataset(spark, options.archive))
    return HttpEndpoint(
        options.url, options.sort_key, options.id_field, options.revision_header
    )


def _build_extract_options(options: argparse.Namespace) -> ExtractOptions:
    paging = PagingOptions(
        options.page_size, options.start_offset, options.max_parallel_requests
    )
    required = REQUIRED_FIELDS if options.require_fields else ()
    return ExtractOptions(
        paging, options.strict, options.pages_per_wave, required_fields=required
    )


def _add_zone_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="folder for the zones and the main table"
    )
    parser.add_argument(
        "--namespace", default="curbledger", help="namespace of the main table"
    )


def _add_feed_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="address of the paged endpoint")
    source_group.add_argument(
        "--archive", help="folder with feed_records.parquet, to load from instead"
    )
    parser.add_argument(
        "--sort-key", default="record_id", help="unique field that orders pages"
    )
    parser.add_argument("--id-field", help="numeric field to keep as record_id")
    parser.add_argument(
        "--revision-header",
        default=HttpEndpoint.revision_header,
        help="response header that changes with the feed; if empty, the feed is read twice",
    )
    parser.add_argument(
        "--page-size", type=int, default=PagingOptions.page_size, help="in records"
    )
    parser.add_argument(
        "--start-offset", type=int, default=PagingOptions.start_offset, help="from 0"
    )
    parser.add_argument("--max-parallel-requests", type=int, help="to spare the source")
    parser.add_argument(
        "--pages-per-wave", type=int, help="pages between two saves of progress"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed value"
    )
    parser.add_argument(
        "--require-fields",
        action="store_true",
        help="fail if no record has a required field",
    )


def _add_rule_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rules", required=True, help="folder with the three rule tables"
    )


def _add_curation_arguments(parser: argparse.ArgumentParser) -> None:
    _add_rule_arguments(parser)
    parser.add_argument(
        "--gentle",
        dest="curation",
        action="store_const",
        const=LENIENT_CURATION,
        default=STANDARD_CURATION,
        help="require only published columns, replace aliases only in the city, pad the month",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *argument_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    zone_args = _add_zone_arguments
    feed_args = _add_feed_arguments
    curation_args = _add_curation_arguments
    add_command("refresh", _refresh, zone_args, feed_args, curation_args).add_argument(
        "--retry-delay",
        type=float,
        default=STAGE_RETRY.delay_seconds,
        help="in seconds",
    )
    add_command("ingest", _ingest, zone_args, feed_args).add_argument(
        "--landing", help="folder for the progress; name it again to resume"
    )
    add_command("curate", _curate, zone_args, curation_args).add_argument(
        "--files", type=int, help="number of stage files"
    )
    add_command("publish", _publish, zone_args)
    add_command("compact", _compact, zone_args).add_argument(
        "--max-rows-per-file",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="the size of a full file",
    )
    add_command("stage-folder", _print_stage_folder, zone_args)
    add_command("reconcile", _reconcile, zone_args, curation_args)
    add_command("unused", _list_unused_folders, zone_args).add_argument(
        "--stream",
        dest="name",
        choices=STREAM_JOBS,
        help="list those of a streaming job instead",
    )
    stream_parser = add_command("stream", _run_stream, zone_args, _add_rule_arguments)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_parser.add_argument(
        "--start-from", help="raw files of a full extract, for the first run"
    )
    add_query_arguments(add_command("query", run_query), discover_queries())
    add_command("list", _list_queries)
    return parser
