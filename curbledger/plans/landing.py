"""Fetch and parse a feed in batches of pages (waves), so an interrupted extract can resume."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, when, xxhash64
from pyspark.sql.types import ArrayType, BooleanType

from curbledger import storage
from curbledger.functions import strict_json
from curbledger.operators.conform import conform_to_raw_schema, parse_records
from curbledger.schemas import LONG, RAW_SCHEMA, TEXT, build_schema
from curbledger.session import get_parallelism
from curbledger.sinks.folders import find_latest_loads, read_folders, write_load
from curbledger.sources.endpoints import Endpoint
from curbledger.sources.paged import SCAN_SCHEMA, PagingOptions, count_pages, scan_pages

_TRACKING_SCHEMA = build_schema(
    SCAN_SCHEMA, fingerprint=LONG, is_record=BooleanType(), fields=ArrayType(TEXT)
)
_WAVE_PREFIX = "records-"
_FINISHED_MARKER = "_finished"


@dataclass(frozen=True)
class ExtractOptions:
    """Options for extracting a feed.

    Attributes:
        paging: Pagination settings.
        strict: Fail on a malformed timestamp or coordinate instead of writing a null.
        pages_per_wave: Pages written per wave, and therefore the most an interruption can lose.
            Defaults to twice the maximum number of concurrent requests.
        max_passes: Maximum number of passes from the first page before failing on a changing feed.
        required_fields: Fail the load if any of these fields is missing from every record; an
            explicit null counts as present. This requires parsing each record a second time.
            Sparse records are kept either way.
    """

    paging: PagingOptions = PagingOptions()
    strict: bool = False
    pages_per_wave: int | None = None
    max_passes: int = 4
    required_fields: tuple[str, ...] = ()


@dataclass(frozen=True)
class Landing:
    """The landing area for one pass over a feed, with all progress checkpointed in ``folder``.

    Each wave is stored in a folder named after its offset range and is committed only once fully
    written. An incomplete wave is ignored, and the next attempt fetches its pages again.
    """

    spark: SparkSession
    folder: str

    def is_finished(self) -> bool:
        return storage.exists(self.spark, f"{self.folder}/{_FINISHED_MARKER}")

    def land_next_wave(self, endpoint: Endpoint, options: ExtractOptions) -> None:
        next(self.land_waves(endpoint, options), None)

    def land_waves(self, endpoint: Endpoint, options: ExtractOptions) -> Iterator[None]:
        """Resume after the last committed wave, yielding between waves and on completion.

        The page size may differ from earlier attempts. The end of the feed is located only once.
        """
        if self.is_finished():
            return
        end_offsets = (
            int(offset_range.partition("-")[2]) for offset_range in self._waves()
        )
        start = max(end_offsets, default=options.paging.start_offset)
        paging = replace(options.paging, start_offset=start)
        remaining_pages = count_pages(endpoint, paging)
        concurrency = paging.max_parallel_requests or get_parallelism(self.spark)
        while num_pages := min(
            remaining_pages, options.pages_per_wave or 2 * concurrency
        ):
            records_df = scan_pages(self.spark, endpoint, paging, num_pages)
            if 2 * num_pages <= self.spark.sparkContext.defaultParallelism:
                # Parsing costs more than a shuffle, so repartition small waves to use all cores.
                records_df = records_df.repartition("record_offset")
            start = paging.start_offset
            end = paging.start_offset + num_pages * paging.page_size
            write_load(
                _to_typed_records(records_df, options),
                f"{self.folder}/{_WAVE_PREFIX}{start}-{end}",
            )
            paging = replace(paging, start_offset=end)
            remaining_pages = remaining_pages - num_pages
            if remaining_pages:
                yield
        storage.write_text(self.spark, f"{self.folder}/{_FINISHED_MARKER}")
        yield

    def read(self) -> DataFrame:
        """Read the landed rows: raw columns if ``is_record`` is true, otherwise the ``payload``."""
        folders = list(self._waves().values())
        return read_folders(
            self.spark, folders, build_schema(_TRACKING_SCHEMA, RAW_SCHEMA)
        )

    def agrees_with(self, endpoint: Endpoint, paging: PagingOptions) -> bool:
        """Reread the feed without storing it and return whether it matches the landed data."""
        source_df = scan_pages(self.spark, endpoint, paging).withColumn(
            "fingerprint", _fingerprint()
        )
        checksum_exprs = (count("*"), bit_xor("fingerprint"))
        return (
            source_df.agg(*checksum_exprs).first()
            == self.read().agg(*checksum_exprs).first()
        )

    def _waves(self) -> dict[str, str]:
        return find_latest_loads(self.spark, self.folder, _WAVE_PREFIX)


def _fingerprint() -> Column:
    return xxhash64("record_offset", "record_id", "payload")


def _to_typed_records(records_df: DataFrame, options: ExtractOptions) -> DataFrame:
    payload = col("payload")
    tracking_cols = {
        "fingerprint": _fingerprint(),
        "fields": when(
            lit(bool(options.required_fields)), strict_json.object_keys(payload)
        ),
        "payload": when(~col("is_record"), payload),
    }
    parsed_df = parse_records(records_df).withColumns(tracking_cols)
    return conform_to_raw_schema(
        parsed_df, keep=_TRACKING_SCHEMA.names, strict=options.strict
    )
