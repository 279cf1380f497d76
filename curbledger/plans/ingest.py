"""Extract the full feed into the raw zone."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bool_or, col, count_if

from curbledger import storage
from curbledger.plans.landing import ExtractOptions, Landing
from curbledger.schemas import RAW_COLUMNS
from curbledger.sinks.folders import Zone
from curbledger.sources.endpoints import Endpoint

MAX_ROWS_PER_RAW_FILE = 100_000


class UnstableFeedError(RuntimeError):
    """Raised when the feed changes during every pass, preventing a consistent snapshot."""


class MissingFieldsError(ValueError):
    """Raised when the required ``fields`` are missing from all of the feed's ``records``."""

    def __init__(self, fields: list[str], records: int) -> None:
        super().__init__(
            f"none of the feed's {records} records has {', '.join(fields)}"
        )
        self.fields, self.records = fields, records


def open_landing(
    spark: SparkSession, landing_dir: str, revision: str | None, pass_index: int = 0
) -> Landing:
    """Return the landing area for one feed revision or pass, isolating its pages from the others."""
    if revision is None:
        return Landing(spark, f"{landing_dir}/pass-{pass_index}")
    return Landing(
        spark,
        f"{landing_dir}/revision-{hashlib.sha256(revision.encode()).hexdigest()[:16]}",
    )


def extract_snapshot(
    spark: SparkSession, endpoint: Endpoint, landing_dir: str, options: ExtractOptions
) -> DataFrame:
    """Extract a consistent snapshot of the feed, resuming from any progress in ``landing_dir``.

    An insert during a pass shifts all later offsets, so pages overlap or leave gaps, and an
    update leaves a stale page. A pass is therefore accepted only if the endpoint's revision stays
    the same throughout or, if it exposes no revision, a second read returns the same data.
    """
    retry = options.paging.retry
    start_pass = max(len(storage.find(spark, landing_dir, "pass-*")) - 1, 0)
    for pass_index in range(start_pass, start_pass + options.max_passes):
        revision = retry.run("revision check", endpoint.revision)
        landing = open_landing(spark, landing_dir, revision, pass_index)
        waves = landing.land_waves(endpoint, options)
        is_unchanged = all(
            retry.run("revision check", endpoint.revision) == revision for _ in waves
        )
        if is_unchanged and (
            revision is not None or landing.agrees_with(endpoint, options.paging)
        ):
            return landing.read()
    raise UnstableFeedError(
        f"the feed changed during each of {options.max_passes} passes"
    )


def require_fields(landed_df: DataFrame, fields: Sequence[str]) -> None:
    """Raise ``MissingFieldsError`` unless each of ``fields`` appears in at least one record."""
    presence_exprs = (bool_or(array_contains("fields", name)) for name in fields)
    record_count, *presence_flags = landed_df.agg(
        count_if("is_record"), *presence_exprs
    ).first()
    if missing_fields := sorted(
        name for name, is_present in zip(fields, presence_flags) if not is_present
    ):
        raise MissingFieldsError(missing_fields, record_count)


def write_raw_zone(df: DataFrame, raw_zone: Zone) -> DataFrame:
    """Overwrite the raw zone with ``df``, limiting the number of rows per file."""
    return raw_zone.replace(df, MAX_ROWS_PER_RAW_FILE)


def ingest(
    endpoint: Endpoint,
    landing_dir: str,
    raw_zone: Zone,
    quarantine_zone: Zone,
    options: ExtractOptions = ExtractOptions(),
) -> None:
    """Overwrite the raw zone with the feed's records and the quarantine zone with invalid payloads.

    Neither zone is modified until the full feed is in ``landing_dir`` and has the required fields.
    To resume an interrupted run, call again with the same ``landing_dir``. Raw rows keep their
    ``record_id``.
    """
    # Field names are only recorded when they are validated, so such runs need their own checkpoint.
    landing_dir = (
        f"{landing_dir}/with-fields" if options.required_fields else landing_dir
    )
    landed_df = extract_snapshot(raw_zone.spark, endpoint, landing_dir, options)
    if options.required_fields:
        require_fields(landed_df, options.required_fields)
    invalid_df = landed_df.filter(~col("is_record"))
    quarantine_zone.replace(invalid_df.select("record_offset", "record_id", "payload"))
    write_raw_zone(
        landed_df.filter("is_record").select("record_id", *RAW_COLUMNS), raw_zone
    )
