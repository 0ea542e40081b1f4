import io
import json
import time
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from pricelake.sources import http
from pricelake.sources.service import (
    DEFAULT_CITIES,
    HOST_HEADER,
    KEY_HEADER,
    LiveService,
    ReplayPriceService,
    city_list,
    fetch_history,
    fetch_today,
)
from tests.builders import make_response, responses, values

# Dummy test values: neither the URL nor the API key is real.
URL = "https://prices.example/v1"
API_KEY = "not-a-real-key"


def test_replay_uses_latest_response_even_if_it_failed(spark):
    recorded_responses = [
        make_response(1, city="a", at=9, body="{} "),
        make_response(2, city="a", at=1),
        make_response(3, city="b", at=1),
        make_response(4, city="b", at=1, status=503),
        make_response(5, city="c", body="oops"),
        make_response(6, city="unlisted"),
    ]
    cities = [("north", city) for city in ("a", "a", "A", "b", "c", None)] + [
        (None, "a")
    ]
    fetched_df = fetch_history(
        ReplayPriceService(responses(spark, recorded_responses)),
        city_list(spark, cities),
    )
    assert values(fetched_df, "city_id", "response_id", "outcome", "body") == [
        ("A", None, "no_answer", None),
        ("a", 1, "ok", "{} "),
        ("b", 4, "http_error", None),
        ("c", 5, "bad_body", None),
    ]


def test_fetch_today_requests_each_scope_once(spark):
    cities_df = city_list(spark, [("n", "a"), ("n", "b"), ("s", None), (None, "c")])
    assert values(
        fetch_today(ReplayPriceService(responses(spark, [])), cities_df),
        "scope",
        "endpoint",
    ) == [
        ("city", "today/india/n/a"),
        ("city", "today/india/n/b"),
        ("country", "today/india"),
        ("state", "today/india/n"),
        ("state", "today/india/s"),
    ]


def test_fetch_history_falls_back_to_default_cities(spark):
    fetched_df = fetch_history(ReplayPriceService(responses(spark, [])))
    assert values(fetched_df, "state_id", "city_id") == sorted(DEFAULT_CITIES)


def test_live_service_requires_api_key_and_omits_it_from_repr(spark, monkeypatch):
    monkeypatch.setenv("PRICE_SERVICE_URL", URL)
    monkeypatch.delenv("PRICE_SERVICE_KEY", raising=False)
    with pytest.raises(ValueError, match="access key"):
        fetch_history(LiveService.from_environment(spark))
    assert API_KEY not in repr(LiveService(spark, URL, API_KEY))


def test_live_service_sends_key_and_host_headers_and_continues_after_failures(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"

    def fake_transport(url, headers, timeout):
        with call_log_path.open("a") as log:
            log.write(f"{url}\n")
        if url.endswith("slow"):
            raise TimeoutError
        return (
            (404, "{}")
            if url.endswith("gone")
            else (200, json.dumps({url: [headers, timeout]}))
        )

    cities_df = city_list(
        spark, [("n", "slow"), ("n", "gone"), ("n", "são x"), ("n", "são x")]
    )
    fetched_df = fetch_history(
        LiveService(spark, URL, API_KEY, transport=fake_transport), cities_df
    )

    assert values(fetched_df, "city_id", "http_status", "outcome") == [
        ("gone", 404, "http_error"),
        ("slow", None, "http_error"),
        ("são x", 200, "ok"),
    ]
    headers = {KEY_HEADER: API_KEY, HOST_HEADER: "prices.example"}
    assert json.loads(fetched_df.filter("outcome = 'ok'").first().body) == {
        f"{URL}/history/india/n/s%C3%A3o%20x": [headers, 30]
    }
    assert len(call_log_path.read_text().splitlines()) == 3


class FakeResponse(io.BytesIO):
    status = 200


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.unredirected_hdrs, timeout) == ({"Key": API_KEY}, 30)
        raise HTTPError(URL, 429, "slow down", {}, FakeResponse("später".encode()))

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    assert http.http_get(URL, {"key": API_KEY}, 30) == (429, "später")


def test_http_get_times_out_on_slow_response(monkeypatch):
    monkeypatch.setattr(http, "urlopen", lambda request, timeout: FakeResponse(b"{}"))
    monkeypatch.setattr(http, "time", SimpleNamespace(monotonic=iter([0, 31]).__next__))
    with pytest.raises(TimeoutError):
        http.http_get(URL, {}, 30)


def test_http_get_limits_stalled_read_to_remaining_timeout(monkeypatch):
    class StalledResponse(FakeResponse):
        def read1(self):
            time.sleep(3)

    monkeypatch.setattr(http, "urlopen", lambda request, timeout: StalledResponse())
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        http.http_get(URL, {}, 0.2)
    assert time.monotonic() - start_time < 2
