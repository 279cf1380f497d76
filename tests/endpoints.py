"""Fake in-memory endpoints that serve synthetic records, some with injected faults."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa

from curbledger.retry import RetryPolicy
from curbledger.sources.endpoints import PAGE_SCHEMA, Endpoint, Page
from curbledger.sources.paged import PagingOptions
from tests.support import make_feed_record, make_request


def paging(page_size, **options):
    return PagingOptions(page_size, retry=RetryPolicy(delay_seconds=0), **options)


def make_records(record_ids, **overrides):
    return tuple(
        (n, make_feed_record(make_request(request_id=f"SR-{n}", **overrides)))
        for n in record_ids
    )


@dataclass(frozen=True)
class ListEndpoint(Endpoint):
    records: tuple

    def fetch(self, offset, limit):
        rows = [
            dict(zip(PAGE_SCHEMA.names, row))
            for row in self.records[offset : offset + limit]
        ]
        return pa.Table.from_pylist(rows, PAGE_SCHEMA)

    def revision(self):
        return repr(self.records)


@dataclass(frozen=True)
class FailingEndpoint(ListEndpoint):
    """Fails the first ``failures`` requests for one page. The ``tally`` file counts attempts."""

    bad_offset: int
    failures: int
    tally: Path

    def fetch(self, offset, limit):
        if offset == self.bad_offset and limit > 1:
            with self.tally.open("a") as counter_file:
                counter_file.write("x")
            if self.tally.stat().st_size <= self.failures:
                raise ConnectionError("service unavailable")
        return super().fetch(offset, limit)


@dataclass(frozen=True)
class TruncatingEndpoint(FailingEndpoint):
    """On a failing request, reports a full page but returns only the first record."""

    def open_page(self, offset, limit):
        try:
            return super().open_page(offset, limit)
        except ConnectionError:
            return Page(limit, self.fetch(offset, 1).to_batches())


@dataclass(frozen=True)
class CappedEndpoint(ListEndpoint):
    cap: int

    def fetch(self, offset, limit):
        return super().fetch(offset, min(limit, self.cap))


@dataclass(frozen=True)
class ChangingEndpoint(Endpoint):
    """Advances to the next snapshot in ``states`` after each fetch of the page at offset 0."""

    states: tuple
    tally: Path
    tells_revision: bool

    def fetch(self, offset, limit):
        page = self._state().fetch(offset, limit)
        if offset == 0 and limit > 1:
            with self.tally.open("a") as counter_file:
                counter_file.write("x")
        return page

    def revision(self):
        return self._state().revision() if self.tells_revision else None

    def _state(self):
        fetch_count = self.tally.stat().st_size if self.tally.exists() else 0
        return self.states[min(fetch_count, len(self.states) - 1)]
