"""Tests for paginated downloads, using synthetic responses and local files instead of a server."""

import io
import json
import urllib.error
import urllib.request

import pytest

from atalaya.plans import ingest, warehouse
from atalaya.sinks.tables import read_table
from atalaya.sources.fetcher import Fetcher
from atalaya.sources.portal import (
    HttpPages,
    IncompleteDownloadError,
    RecordedPages,
    download,
    scan_api,
)
from atalaya.warehouse.portal_seed import seed_from_portal
from atalaya.warehouse.store import Warehouse
from tests.compare import collect_sorted_rows
from tests.made_up import make_api_record, make_df, make_response, write_inputs

NO_RETRY_FETCHER = Fetcher(attempts=1)


def test_only_complete_pulls_are_written_and_failures_record_offset(spark, tmp_path):
    page_sizes_by_pull = {
        1: {0: 2, 2: 2, 4: 0, 6: 2},
        2: {0: 2, 4: 1},
        3: {0: 3, 2: 0, 3: 1},
        4: {2: 1},
        5: {offset: 2 for offset in range(0, 80, 2)} | {7: 1, 80: 1},
    }
    pages = [
        (size, pull, offset)
        for pull, sizes in page_sizes_by_pull.items()
        for offset, size in sizes.items()
    ]
    data_dir = write_inputs(
        tmp_path, api_pages=[make_response(n, *page) for n, page in enumerate(pages)]
    )
    assert collect_sorted_rows(
        ingest.api_paged_download(spark, data_dir, data_dir)
    ) == [
        (1, "complete", 3, 4),
        (2, "failed", 1, 2),
        (3, "complete", 2, 4),
        (4, "failed", 0, 0),
        (5, "complete", 41, 81),
    ]
    counts_df = read_table(spark, data_dir, "raw_records").groupBy("pull_id").count()
    assert collect_sorted_rows(counts_df) == [(1, 4), (3, 4), (5, 81)]
    assert collect_sorted_rows(read_table(spark, data_dir, "failed_pulls")) == [
        (2, 2),
        (4, 0),
    ]


def _make_fake_portal(directory, num_records: int) -> str:
    directory.mkdir()
    for offset in range(0, num_records + 1, 2):
        page = [
            make_api_record(cantidad=f"{n:02d}")
            for n in range(offset, min(offset + 2, num_records))
        ]
        (directory / f"{offset}-2.json").write_text(json.dumps(page))
    return directory.as_uri() + "/{offset}-{limit}.json"


def test_pulls_of_unknown_length_are_fetched_in_batches(spark, tmp_path):
    urls = {
        1: _make_fake_portal(tmp_path / "a", 9),
        2: _make_fake_portal(tmp_path / "b", 2),
    }
    result = download(
        spark, HttpPages(urls, page_size=2, pages_per_wave=2, fetcher=NO_RETRY_FETCHER)
    )
    assert collect_sorted_rows(result.pulls) == [
        (1, "complete", 5, 9, None),
        (2, "complete", 2, 2, None),
    ]
    counts = collect_sorted_rows(result.records.filter("pull_id = 1"), "cantidad")
    assert counts == [(f"{n:02d}",) for n in range(9)]


def test_scan_api_returns_all_records_or_raises(spark, tmp_path):
    url = _make_fake_portal(tmp_path / "a", 7)
    options = {"page_size": 2, "fetcher": NO_RETRY_FETCHER}
    assert scan_api(spark, url, **options).count() == 7
    (tmp_path / "a" / "4-2.json").write_text('{"error": true}')
    with pytest.raises(IncompleteDownloadError, match="offset 4"):
        scan_api(spark, url, **options)


def test_warehouse_is_seeded_directly_from_portal(spark, tmp_path):
    for offset in range(0, 128, 2):
        records = [make_api_record()] * (2 if offset < 4 else 0)
        (tmp_path / f"{offset}.json").write_text(json.dumps(records))
    url = tmp_path.as_uri() + "/{offset}.json"
    assert warehouse.portal_warehouse_seed(spark, url, page_size=2).count() == 4
    assert ingest.portal_download(spark, url, page_size=2).count() == 4


def test_missing_page_leaves_warehouse_unchanged(spark, tmp_path):
    output_dir = str(tmp_path)
    store = Warehouse(spark, f"{tmp_path}/warehouse")
    complete_pages = RecordedPages(make_df(spark, "api_pages", [make_response(1, 1)]))
    incomplete_pages = RecordedPages(
        make_df(spark, "api_pages", [make_response(1, 0), make_response(2, 2, pull=7)])
    )
    assert (
        seed_from_portal(spark, incomplete_pages, output_dir) == "refused"
        and not store.is_built()
    )
    assert seed_from_portal(spark, complete_pages, output_dir) == "built"
    assert seed_from_portal(spark, None, output_dir) == "skipped"
    assert (
        seed_from_portal(spark, incomplete_pages, output_dir, force=True) == "refused"
    )
    assert store.star().facts.count() == 1
    assert collect_sorted_rows(read_table(spark, output_dir, "failed_pulls")) == [
        (7, 2)
    ]


def test_url_template_requires_offset_placeholder():
    with pytest.raises(ValueError, match="offset"):
        HttpPages({1: "https://portal.invalid/"})


def _make_http_error(code: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError("", code, "refused", None, None)


@pytest.mark.parametrize(
    "failures, answer, requests",
    [
        ([TimeoutError(), _make_http_error(503)], (200, "[]"), 3),
        ([_make_http_error(429)], (200, "[]"), 2),
        ([_make_http_error(404)], (404, "refused"), 1),
        ([TimeoutError()] * 3, (None, None), 3),
    ],
)
def test_fetcher_uses_60s_timeout_and_retries_transient_errors(
    monkeypatch, failures, answer, requests
):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        if len(calls) <= len(failures):
            raise failures[len(calls) - 1]
        response = io.BytesIO(b"[]")
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert Fetcher(first_wait=0).get("https://portal.invalid/") == answer
    assert calls == [("https://portal.invalid/", 60)] * requests
