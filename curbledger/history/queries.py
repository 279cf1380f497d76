"""History jobs that read a folder of input tables and write to a scratch workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from curbledger.dataset import Dataset
from curbledger.functions.dates import epoch_micros
from curbledger.history import statuses, versions
from curbledger.history.months import apply_and_report
from curbledger.history.upsert import CurrentRequests
from curbledger.operators.curate import curate
from curbledger.sinks.folders import write_folder
from curbledger.sinks.main_table import MainTable
from curbledger.storage import Workspace, new_scratch_path


def latest_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extract, keeping the latest record for each request."""
    return versions.latest_versions(Dataset(spark, data_dir).table("raw_requests"))


def weekly_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests added, removed or changed since last week's extract."""
    data = Dataset(spark, data_dir)
    return versions.extract_diff(
        data.table("prior_requests"), data.table("raw_requests")
    )


def upsert_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates in two batches, replay the second, and return the current requests."""
    data = Dataset(spark, data_dir)
    updates = data.table("request_updates")
    delivered_micros = epoch_micros(col("delivered_at"))
    cutoff = updates.agg(avg(delivered_micros)).first()[0]
    first_batch = updates.filter(delivered_micros <= cutoff)
    second_batch = updates.filter(delivered_micros > cutoff)

    current_requests = CurrentRequests(Workspace.scratch(spark, "upsert"))
    current_requests.start_from(data.table("raw_requests"))
    for batch in (first_batch, second_batch, second_batch):
        current_requests.merge(batch)
    return current_requests.read()


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to the main table and report the changes per month partition."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "months")
    current_requests = CurrentRequests(workspace)
    current_requests.start_from(data.table("raw_requests"))
    main = MainTable.within(workspace)
    main.replace(curate(current_requests.read(), data.rules))
    changes = current_requests.merge_tracked(data.table("request_updates"))
    return apply_and_report(main, changes, data.rules)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each request's status history with validity periods (SCD Type 2)."""
    history = _load_status_periods(Dataset(spark, data_dir)).drop("next_status")
    return write_folder(history, new_scratch_path(spark, "status_history"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions, including reopenings, and the wait time before each."""
    return statuses.summarize_transitions(
        _load_status_periods(Dataset(spark, data_dir))
    )


def status_as_known_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time status counts as of each Sunday's report."""
    data = Dataset(spark, data_dir)
    return statuses.count_weekly_statuses_as_of(
        data.table("request_updates"), data.lookup("status_rules")
    )


def _load_status_periods(data: Dataset) -> DataFrame:
    return statuses.status_periods(
        data.table("request_updates"), data.lookup("status_rules")
    )
