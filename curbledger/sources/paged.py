"""Read an offset-paginated endpoint as a DataFrame, with executors fetching pages in parallel."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbledger.retry import RetryPolicy
from curbledger.schemas import FEED_SCHEMA, LONG, build_schema
from curbledger.shipping import register_pickle_by_value
from curbledger.sources.endpoints import Endpoint

SCAN_SCHEMA = build_schema(
    build_schema(record_offset=LONG, page_offset=LONG), FEED_SCHEMA
)

_MAX_OFFSET = 2**62


class ShortPageError(RuntimeError):
    """Raised when a page has fewer records than expected before the end of the feed."""


@dataclass(frozen=True)
class PagingOptions:
    """Pagination settings for reading a feed.

    Attributes:
        page_size: Number of records to fetch per request.
        start_offset: Zero-based offset of the first record to fetch.
        max_parallel_requests: Limits the load on the source. If unset, each page gets its own task.
        retry: Retry policy applied to each request.
    """

    page_size: int = 100_000
    start_offset: int = 0
    max_parallel_requests: int | None = None
    retry: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.start_offset < 0:
            raise ValueError(
                "the page size must be positive and the start offset not negative"
            )


def count_pages(endpoint: Endpoint, paging: PagingOptions) -> int:
    """Count the non-empty pages by exponential search, using O(log n) single-record requests."""

    def is_past_end(page_index: int) -> bool:
        offset = paging.start_offset + page_index * paging.page_size
        return paging.retry.run(
            f"probe at {offset}", lambda: _is_end_of_feed(endpoint, offset)
        )

    upper_bound = 1
    while not is_past_end(upper_bound):
        upper_bound *= 2
        if upper_bound * paging.page_size > _MAX_OFFSET:
            raise ValueError(
                "the feed has no end; the endpoint seems to ignore the offset"
            )
    return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_past_end)


def scan_pages(
    spark: SparkSession,
    endpoint: Endpoint,
    paging: PagingOptions = PagingOptions(),
    num_pages: int | None = None,
) -> DataFrame:
    """Read records and their offsets from ``num_pages`` pages, or to the end of the feed by default.

    Every action on the result calls the endpoint again, so write it to storage before reusing it.
    """
    if num_pages is None:
        num_pages = count_pages(endpoint, paging)
    num_partitions = max(1, min(num_pages, paging.max_parallel_requests or num_pages))
    end_offset = paging.start_offset + num_pages * paging.page_size

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in batch.column(0).to_pylist():
                yield from _fetch_page_with_retry(endpoint, offset, paging)

    register_pickle_by_value(type(endpoint).__module__)
    offsets_df = spark.range(
        paging.start_offset, end_offset, paging.page_size, num_partitions
    )
    return offsets_df.mapInArrow(fetch_pages, SCAN_SCHEMA)


def _fetch_page_with_retry(
    endpoint: Endpoint, offset: int, paging: PagingOptions
) -> Iterator[pa.RecordBatch]:
    """Stream a page in batches. On failure, refetch it and resume after the last record yielded."""
    next_offset, batches = offset, None

    def read_next_batch() -> pa.RecordBatch | None:
        nonlocal batches
        batches = batches or _fetch_complete_page(
            endpoint, offset, paging.page_size, next_offset - offset
        )
        try:
            return next(batches, None)
        except Exception:
            batches = None
            raise

    while (batch := paging.retry.run(f"page at {offset}", read_next_batch)) is not None:
        record_offsets = pa.array(
            range(next_offset, next_offset + len(batch)), pa.int64()
        )
        page_offsets = pa.repeat(pa.scalar(offset, pa.int64()), len(batch))
        yield pa.record_batch(
            [record_offsets, page_offsets, *batch.columns], names=SCAN_SCHEMA.names
        )
        next_offset += len(batch)


def _fetch_complete_page(
    endpoint: Endpoint, offset: int, limit: int, skip: int
) -> Iterator[pa.RecordBatch]:
    """Yield a page's batches, skipping the first ``skip`` records, and validate its record count.

    Servers can cap or truncate responses, so a short page is accepted only at the end of the feed.
    """
    page = endpoint.open_page(offset, limit)
    records_read = 0
    if page.size > limit:
        raise ValueError(
            f"asked for {limit} records at offset {offset} and got {page.size}"
        )
    if page.size < limit and not _is_end_of_feed(endpoint, offset + page.size):
        raise ShortPageError(f"got {page.size} of {limit} records at offset {offset}")
    for batch in page.batches:
        if len(remaining := batch[max(skip - records_read, 0) :]):
            yield remaining
        records_read += len(batch)
    if records_read != page.size:
        raise ShortPageError(
            f"got {records_read} of {page.size} records at offset {offset}"
        )


def _is_end_of_feed(endpoint: Endpoint, offset: int) -> bool:
    return len(endpoint.fetch(offset, 1)) == 0
