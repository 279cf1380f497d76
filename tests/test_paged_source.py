import io
import json
import urllib.error
import urllib.parse
import urllib.request
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from curbledger.sources.endpoints import ArchiveEndpoint, HttpEndpoint
from curbledger.sources.paged import (
    SCAN_SCHEMA,
    PagingOptions,
    _fetch_page_with_retry,
    count_pages,
    scan_pages,
)
from tests.endpoints import (
    TruncatingEndpoint,
    CappedEndpoint,
    FailingEndpoint,
    ListEndpoint,
    make_records,
    paging,
)
from tests.support import settings, values


@pytest.mark.parametrize("size", [0, 1, 4, 5, 8])
def test_scan_returns_each_record_exactly_once(spark, size):
    endpoint = ListEndpoint(make_records(range(0, 3 * size, 3)))
    scan_df = scan_pages(spark, endpoint, paging(4))
    assert scan_df.schema == SCAN_SCHEMA
    assert values(scan_df, "record_offset", "page_offset", "record_id") == [
        (offset, offset // 4 * 4, offset * 3) for offset in range(size)
    ]


def test_count_pages_across_feed_sizes():
    for size in range(70):
        assert count_pages(ListEndpoint(((0, ""),) * size), paging(3)) == -(-size // 3)


def test_scan_respects_start_offset_and_max_parallel_requests(spark):
    options = paging(2, start_offset=1, max_parallel_requests=3)
    scan_df = scan_pages(spark, ListEndpoint(make_records(range(20))), options)
    assert values(scan_df, "record_offset") == list(range(1, 20))
    assert scan_df.select(spark_partition_id()).distinct().count() == 3


def test_scan_retries_transient_failure(spark, tmp_path):
    endpoint = FailingEndpoint(make_records(range(9)), 4, 2, tmp_path / "tally")
    assert values(scan_pages(spark, endpoint, paging(4)), "record_id") == list(range(9))


def test_scan_fails_when_retries_are_exhausted(spark, tmp_path):
    endpoint = FailingEndpoint(make_records(range(9)), 4, 99, tmp_path / "tally")
    with pytest.raises(PythonException, match="service unavailable"):
        scan_pages(spark, endpoint, paging(4)).collect()


def test_truncated_page_resumes_without_duplicates_or_fails_scan(spark, tmp_path):
    endpoint = TruncatingEndpoint(make_records(range(9)), 4, 2, tmp_path / "passing")
    scan_df = scan_pages(spark, endpoint, paging(4))
    assert values(scan_df, "record_offset", "record_id") == [(n, n) for n in range(9)]
    endpoint = TruncatingEndpoint(make_records(range(9)), 4, 99, tmp_path / "lasting")
    with pytest.raises(PythonException, match="got 1 of 4 records"):
        scan_pages(spark, endpoint, paging(4)).collect()


def test_scan_fails_when_server_caps_page_size(spark):
    with pytest.raises(PythonException, match="got 3 of 100 records"):
        scan_pages(
            spark, CappedEndpoint(make_records(range(9)), 3), paging(100)
        ).collect()


def test_count_pages_raises_when_endpoint_ignores_offset():
    with pytest.raises(ValueError, match="no end"):
        count_pages(
            SimpleNamespace(fetch=lambda offset, limit: ["the first record"]),
            paging(10),
        )


def test_paging_options_reject_zero_page_size():
    with pytest.raises(ValueError):
        PagingOptions(page_size=0)


def test_archive_endpoint_fetches_slices_across_files(spark, sample, workspace):
    feed_df = sample.table("feed_records")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        endpoint = ArchiveEndpoint.build(feed_df, workspace.folder("an archive"))
    assert len(endpoint.files) > 1
    records = feed_df.orderBy("record_id").toArrow().to_pylist()
    size = len(records)
    for offset, limit in [
        (0, 1),
        (150, 700),
        (endpoint.starts[1], 5),
        (size - 1, 9),
        (size, 1),
    ]:
        assert (
            endpoint.fetch(offset, limit).to_pylist()
            == records[offset : offset + limit]
        )


def test_archive_page_is_streamed_with_bounded_memory(spark, workspace):
    feed_df = spark.range(60_000).selectExpr(
        "id AS record_id", "lpad(id, 1000, 'x') AS payload"
    )
    endpoint = ArchiveEndpoint.build(feed_df, workspace.folder("archive"))
    baseline_bytes = pa.total_allocated_bytes()
    record_ids = []
    for batch in _fetch_page_with_retry(endpoint, 2_500, PagingOptions(55_000)):
        assert pa.total_allocated_bytes() - baseline_bytes < 15_000_000
        assert batch["record_offset"] == batch["record_id"]
        record_ids += batch["record_id"].to_pylist()
    assert record_ids == list(range(2_500, 57_500))


class FakeTransport:
    """Stub for ``urlopen`` that records the requests it receives."""

    def __init__(self, monkeypatch, body):
        self.body, self.requests = body, []
        monkeypatch.setattr(urllib.request, "urlopen", self.open)

    def open(self, request, timeout):
        self.requests.append(request)
        if self.body is None:
            raise urllib.error.HTTPError(request.full_url, 503, "unavailable", {}, None)
        response = io.BytesIO(self.body.encode())
        response.headers = {"Last-Modified": "Sun, 07 Apr 2024 04:00:00 GMT"}
        return response


def test_http_request_includes_offset_limit_and_order(monkeypatch):
    records = [{"row": "7", "sr_number": "é"}, {"sr_number": "2"}, None]
    transport = FakeTransport(monkeypatch, json.dumps(records))
    endpoint = HttpEndpoint(
        "https://feed.example/requests.json?city=v", "row", id_field="row"
    )
    page = endpoint.fetch(200, 100)
    assert page["record_id"].to_pylist() == [7, None, None]
    assert [json.loads(payload) for payload in page["payload"].to_pylist()] == records
    query_params = dict(
        urllib.parse.parse_qsl(
            urllib.parse.urlsplit(transport.requests[0].full_url).query
        )
    )
    assert query_params == {
        "city": "v",
        "$limit": "100",
        "$offset": "200",
        "$order": "row",
    }
    assert endpoint.revision() == "Sun, 07 Apr 2024 04:00:00 GMT"


@pytest.mark.parametrize("elements", [[], ['{"x": 1.50, "x": "],"}', "[]"]])
def test_http_response_is_split_into_verbatim_records(monkeypatch, elements):
    FakeTransport(monkeypatch, f" [ {' , '.join(elements)} ]\n")
    page = HttpEndpoint("https://feed.example/requests.json", "row").fetch(0, 10)
    assert page["payload"].to_pylist() == elements


# Synthetic failed and malformed responses.
@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        '{"error":true}',
        '[{"sr_number":',
        "[",
        "[{}",
        "[{},]",
        "[{} {}]",
        "[]x",
    ],
)
def test_failed_or_malformed_http_response_raises(monkeypatch, body):
    FakeTransport(monkeypatch, body)
    with pytest.raises((ValueError, urllib.error.HTTPError)):
        HttpEndpoint("https://feed.example/requests.json", "row").fetch(0, 10)
