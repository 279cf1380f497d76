"""Endpoints that serve a feed with offset/limit pagination."""

import json
import re
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from curbledger.schemas import FEED_SCHEMA

PAGE_SCHEMA = pa.schema([("record_id", pa.int64()), ("payload", pa.string())])

_RECORDS_PER_BATCH = 2_000
_ARCHIVE_ROW_GROUP_BYTES = 4 * 1024 * 1024
_ARRAY_START = re.compile(r"\s*\[\s*(?P<end>\]\s*\Z)?")
_AFTER_ELEMENT = re.compile(r"\s*(?:,\s*|(?P<end>\]\s*\Z))")


@dataclass(frozen=True)
class Page:
    """A response page of ``size`` records. ``batches`` should be consumed only once."""

    size: int
    batches: Iterable[pa.RecordBatch]


class Endpoint(ABC):
    """A feed with a stable sort order. Must be picklable because it is called on executors."""

    @abstractmethod
    def fetch(self, offset: int, limit: int) -> pa.Table:
        """Fetch up to ``limit`` records starting at ``offset``, as a table with ``PAGE_SCHEMA``."""

    def open_page(self, offset: int, limit: int) -> Page:
        """Fetch a page as record batches. Subclasses may stream it instead of buffering it."""
        records = self.fetch(offset, limit)
        return Page(len(records), records.to_batches(_RECORDS_PER_BATCH))

    def revision(self) -> str | None:
        """Return a token that changes whenever the feed changes, or None if unsupported."""
        return None


@dataclass(frozen=True)
class HttpEndpoint(Endpoint):
    """An HTTP API that accepts ``$limit``, ``$offset`` and ``$order`` and returns a JSON array.

    Attributes:
        url: Resource URL, including any additional query parameters.
        sort_key: Unique field to sort by. Unordered pagination can duplicate or skip records.
        id_field: Optional numeric field used as ``record_id``.
        revision_header: Optional response header that changes if and only if the feed changes.
        headers: Headers sent with every request, such as an access token.
        timeout_seconds: Socket timeout for an unresponsive server.
    """

    url: str
    sort_key: str
    id_field: str | None = None
    revision_header: str | None = "Last-Modified"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 300.0

    def fetch(self, offset: int, limit: int) -> pa.Table:
        with self._open(offset, limit) as response:
            body = response.read().decode("utf-8-sig")
        ids, payloads = [], []
        for record, raw_json in _iter_array_elements(body):
            ids.append(self._record_id(record))
            payloads.append(raw_json)
        return pa.table([ids, payloads], schema=PAGE_SCHEMA)

    def revision(self) -> str | None:
        if not self.revision_header:
            return None
        with self._open(offset=0, limit=1) as response:
            return response.headers.get(self.revision_header)

    def _open(self, offset: int, limit: int):
        params = {"$limit": limit, "$offset": offset, "$order": self.sort_key}
        page_url = (
            self.url
            + ("&" if "?" in self.url else "?")
            + urllib.parse.urlencode(params)
        )
        request = urllib.request.Request(page_url, headers=dict(self.headers))
        return urllib.request.urlopen(request, timeout=self.timeout_seconds)

    def _record_id(self, record: object) -> int | None:
        value = record.get(self.id_field) if isinstance(record, dict) else None
        return None if value is None else int(value)


@dataclass(frozen=True)
class ArchiveEndpoint(Endpoint):
    """Serves an archived feed export, so backfills use the same code path as live loads.

    Attributes:
        folder: Location of the sorted copy of the export.
        files: File URIs in ``record_id`` order, at most one per shuffle partition.
        starts: Offset of each file's first record, followed by the total record count.
        file_system: Filesystem rooted at ``folder``. PyArrow does not read the Hadoop configuration,
            so pass one if the store depends on it. Inferred from the URI scheme by default.
    """

    folder: str
    files: tuple[str, ...]
    starts: tuple[int, ...]
    file_system: pyarrow.fs.FileSystem | None = field(default=None, repr=False)

    @classmethod
    def build(
        cls,
        feed: DataFrame,
        folder: str,
        file_system: pyarrow.fs.FileSystem | None = None,
    ) -> "ArchiveEndpoint":
        """Write ``feed`` to a new ``folder``, sorted by ``record_id``, and return its endpoint."""
        writer = feed.select(FEED_SCHEMA.names).orderBy("record_id").write
        writer.option("parquet.block.size", _ARCHIVE_ROW_GROUP_BYTES)
        writer.option("maxRecordsPerFile", 0).parquet(folder)
        file_stats = sorted(
            feed.sparkSession.read.schema(FEED_SCHEMA)
            .parquet(folder)
            .groupBy(col("_metadata.file_path").alias("uri"))
            .agg(F.min("record_id").alias("first_id"), count("*").alias("records"))
            .collect(),
            key=lambda file: file.first_id,
        )
        offsets = accumulate((file.records for file in file_stats), initial=0)
        return cls(
            folder, tuple(file.uri for file in file_stats), tuple(offsets), file_system
        )

    @property
    def record_count(self) -> int:
        return self.starts[-1]

    def fetch(self, offset: int, limit: int) -> pa.Table:
        return pa.Table.from_batches(self._batches(offset, limit), PAGE_SCHEMA)

    def open_page(self, offset: int, limit: int) -> Page:
        return Page(
            max(0, min(limit, self.record_count - offset)), self._batches(offset, limit)
        )

    def revision(self) -> str:
        return self.folder

    def _batches(self, offset: int, limit: int) -> Iterator[pa.RecordBatch]:
        for file_index in range(bisect_right(self.starts, offset) - 1, len(self.files)):
            start_row = offset - self.starts[file_index]
            if start_row + limit <= 0:
                break
            yield from _read_rows(
                self._open(self.files[file_index]), start_row, start_row + limit
            )

    def _open(self, uri: str) -> pq.ParquetFile:
        if self.file_system:
            return pq.ParquetFile(uri.rpartition("/")[2], filesystem=self.file_system)
        file_system, path = pyarrow.fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        return pq.ParquetFile(path, filesystem=file_system)


def _iter_array_elements(body: str) -> Iterator[tuple[object, str]]:
    """Yield each parsed element of a JSON array with its raw text.

    Incremental decoding uses far less memory than decoding the whole page at once.
    """
    decoder = json.JSONDecoder()
    separator = _ARRAY_START.match(body)
    while separator and not separator["end"]:
        element, stop = decoder.raw_decode(body, separator.end())
        yield element, body[separator.end() : stop]
        separator = _AFTER_ELEMENT.match(body, stop)
    if not separator:
        raise ValueError("the answer is not one complete JSON array")


def _read_rows(file: pq.ParquetFile, start: int, stop: int) -> Iterator[pa.RecordBatch]:
    """Yield rows ``[start, stop)`` of a Parquet file, reading only the overlapping row groups."""
    with file:
        group_end = 0
        for group in range(file.num_row_groups):
            position, group_end = (
                group_end,
                group_end + file.metadata.row_group(group).num_rows,
            )
            if group_end <= start:
                continue
            for batch in file.iter_batches(
                _RECORDS_PER_BATCH, [group], use_threads=False
            ):
                slice_start, slice_end = max(start - position, 0), min(
                    stop - position, len(batch)
                )
                if slice_start < slice_end:
                    yield pa.record_batch(
                        batch[slice_start:slice_end].columns, schema=PAGE_SCHEMA
                    )
                position += len(batch)
                if position >= stop:
                    return
