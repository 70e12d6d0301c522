"""Download retry tests. URLs and responses are mocked; no network requests are made."""

import io
import json
import urllib.error
import urllib.request
from datetime import datetime

import pytest

from stocktake.sources import sheet_fetch
from tests.support import assert_rows, table


def test_only_rate_limits_and_timeouts_are_retried(spark, monkeypatch):
    statuses_by_city = {
        "Quick": [200, 500],
        "Busy": [429, None, 200],
        "Gone": [404, 200],
        "Swamped": [429, 429, 429, 200],
    }
    download_rows = [
        (hash((city, minute)), city, datetime(2025, 10, 1, 0, minute), status, "a,b")
        for city, statuses in statuses_by_city.items()
        for minute, status in enumerate(statuses)
    ]
    downloads = table(spark, "sheet_downloads", download_rows * 2)
    retry_delays = []
    monkeypatch.setattr(sheet_fetch, "sleep", retry_delays.append)

    cities = downloads.select("city").distinct()
    attempts = sheet_fetch.fetch_sheets(
        cities, sheet_fetch.make_replay_transport(downloads)
    )

    assert retry_delays == [60, 60]
    assert_rows(
        attempts.select("city", "attempt", "outcome"),
        [
            ("Quick", 1, "fetched"),
            ("Gone", 1, "refused"),
            *[
                (city, attempt, "retried")
                for city in ("Busy", "Swamped")
                for attempt in (1, 2)
            ],
            ("Busy", 3, "fetched"),
            ("Swamped", 3, "gave_up"),
        ],
    )


def test_executor_fetch_failure_does_not_affect_other_cities(spark):
    def fake_http_get(url):
        if "slow" in url:
            raise TimeoutError
        return json.dumps({"http_status": 200, "csv_text": url})

    city_urls = [("Ash", "https://sheets.example/ash"), ("Elm", "https://slow.example")]
    locations = table(spark, "city string, url string", city_urls)
    attempts = sheet_fetch.fetch_sheets(
        locations, sheet_fetch.make_http_transport(2, fake_http_get), 2, retry_seconds=0
    )

    assert attempts.select("download_id").distinct().count() == 3
    assert_rows(
        attempts.select("city", "http_status", "csv_text"),
        [("Ash", 200, city_urls[0][1]), ("Elm", None, None), ("Elm", None, None)],
    )


def test_http_get_serializes_responses_and_rejects_file_urls(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if "busy" in url:
            raise urllib.error.HTTPError(url, 429, "Too many requests", None, None)
        return FakeResponse("\ufeffé,b".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert json.loads(sheet_fetch.http_get("https://ok.example"))["csv_text"] == "é,b"
    assert (
        json.loads(sheet_fetch.http_get("https://busy.example"))["http_status"] == 429
    )
    with pytest.raises(ValueError):
        sheet_fetch.http_get("file:///made/up")
