"""Verify that multi-stage jobs return correct results despite repeated loss of shuffle output."""

import pytest

from curbledger.definitions import load_sql_definition
from curbledger.history.queries import refresh_changed_months
from curbledger.operators.joins import MAX_BROADCAST_SETTING
from curbledger.plans.queries import weekly_full_refresh
from curbledger.spatial.queries import incident_clusters
from tests.support import assert_matches_sql, settings

SHUFFLE_HEAVY_CONF = {
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (weekly_full_refresh, "main_table_from_feed"),
        (refresh_changed_months, "month_changes"),
        (incident_clusters, "incidents"),
    ],
)
def test_results_are_correct_after_executor_loss(
    spark, sample_dir, executor_losses, job, definition
):
    with settings(spark, SHUFFLE_HEAVY_CONF):
        assert_matches_sql(
            job(spark, sample_dir), load_sql_definition(definition), sample_dir
        )
