"""Tests for polling against stub endpoints. The API key and all responses are synthetic."""

import io
import threading
from datetime import timedelta
from types import SimpleNamespace

import pytest
import requests

from skymart import schemas
from skymart.sources import inputs
from skymart.sources.endpoint import (
    Response,
    HttpEndpoint,
    PollWorker,
    PollPolicy,
    Request,
    dispatch_requests,
)
from skymart.sources.jobs import live_endpoint_poll
from skymart.sources.polling import URL_ENV_VAR, poll_cities, summarise_poll_outcomes
from tests.rows import make_df, append_input_file, collect_sorted_tuples, values

API_KEY = "made up/key"
NO_BACKOFF_POLICY = PollPolicy(backoff_seconds=0, lanes=2)
POLLED_FIELDS = {"load_run_id": "poll", "city_id": 7}


def make_cities_df(spark, ids):
    return make_df(spark, schemas.CITIES, [{"id": raw_id} for raw_id in ids])


@pytest.mark.parametrize(
    ("answers", "asked"),
    [
        ([200], 1),
        ([404, 200], 1),
        ([429, 200], 2),
        ([None, 503, 200], 3),
        ([500] * 9, 3),
    ],
)
def test_retries_only_transient_errors_up_to_max_attempts(answers, asked):
    worker = PollWorker(
        lambda request: Response(answers[request.attempt - 1]),
        API_KEY,
        NO_BACKOFF_POLICY,
        lanes=1,
    )
    assert [attempt["status"] for attempt in worker.attempts(POLLED_FIELDS)] == answers[
        :asked
    ]


@pytest.mark.parametrize(
    ("asked_wait", "expected"), [(0, [2, 4, 8]), (5, [5, 5, 8]), (120, [120, 120, 120])]
)
def test_retry_delay_is_max_of_exponential_backoff_and_retry_after(
    monkeypatch, asked_wait, expected
):
    delays = []
    clock = SimpleNamespace(sleep=delays.append, monotonic=lambda: 0.0)
    monkeypatch.setattr("skymart.sources.endpoint.time", clock)
    policy = PollPolicy(max_attempts=4, backoff_seconds=2)
    worker = PollWorker(
        lambda _: Response(429, wait_seconds=asked_wait), API_KEY, policy, lanes=1
    )
    list(worker.attempts(POLLED_FIELDS))
    assert delays == expected


def test_polls_each_valid_city_once_across_repeated_actions(spark, warehouse, tmp_path):
    call_log = tmp_path / "calls"

    def endpoint(request: Request) -> Response:
        with open(call_log, "a") as file:
            print(request.city_id, file=file)
        return Response(200, "{}")

    cities_df = make_cities_df(spark, ["7", " 7", "+8", "x", None, "1.5"])
    responses_df = poll_cities(
        warehouse, cities_df, endpoint, API_KEY, NO_BACKOFF_POLICY
    )
    assert values(responses_df, "city_id") == values(responses_df, "city_id") == [7, 8]
    assert sorted(call_log.read_text().split()) == ["7", "8"]


def test_poll_continues_after_city_failure_and_redacts_api_key(spark, warehouse):
    def endpoint(request: Request) -> Response:
        if request.city_id == 1:
            raise TimeoutError("no answer from /w?id=1&appid=made+up%2Fkey")
        return Response(401, f"unknown key {request.api_key}")

    responses_df = poll_cities(
        warehouse,
        make_cities_df(spark, ["1", "2"]),
        endpoint,
        API_KEY,
        NO_BACKOFF_POLICY,
    )
    assert collect_sorted_tuples(
        summarise_poll_outcomes(responses_df),
        "city_id",
        "requests",
        "status",
        "body",
        "failed",
    ) == [
        (1, 3, None, None, True),
        (2, 1, 401, "unknown key ***", True),
    ]
    errors = set(values(responses_df, "error"))
    assert errors == {None, "TimeoutError: no answer from /w?id=1&appid=***"}
    assert len(set(values(responses_df, "response_id"))) == 4
    assert API_KEY not in repr(Request(1, 1, 1.0, API_KEY))


def test_workers_respect_global_rate_limit(spark, warehouse):
    policy = PollPolicy(requests_per_second=40, lanes=4)
    cities_df = make_cities_df(spark, map(str, range(60)))
    responses_df = poll_cities(
        warehouse, cities_df, lambda _: Response(200), API_KEY, policy
    )
    request_times = values(responses_df, "requested_at")
    assert len(request_times) == 60
    # Each worker may exceed its share by one request at the very start of a window.
    for window_start, window_end in zip(
        request_times, request_times[20 + policy.lanes :]
    ):
        assert window_end - window_start >= timedelta(seconds=0.5)


def test_slow_request_does_not_block_others_in_same_task():
    last_city_done = threading.Event()

    def endpoint(request: Request) -> Response:
        if request.city_id == 9:
            last_city_done.set()
        return Response(200 if request.city_id or last_city_done.wait(10) else 408)

    workers = [
        PollWorker(endpoint, API_KEY, NO_BACKOFF_POLICY, lanes=2) for _ in range(2)
    ]
    attempts = dispatch_requests(
        [{**POLLED_FIELDS, "city_id": city_id} for city_id in range(10)], workers
    )
    assert sorted((a["city_id"], a["status"]) for a in attempts) == [
        (n, 200) for n in range(10)
    ]


def test_poll_limit_selects_smallest_city_ids(spark, warehouse):
    cities_df = make_cities_df(spark, ["10", "9", "009", "-2"])
    responses_df = poll_cities(
        warehouse,
        cities_df,
        lambda _: Response(200),
        API_KEY,
        NO_BACKOFF_POLICY,
        limit=2,
    )
    assert values(responses_df, "city_id") == [-2, 9]


def test_http_request_includes_city_id_api_key_and_timeout():
    class EchoAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout=None, **_):
            response = requests.Response()
            response.status_code, response.headers["Retry-After"] = 429, "3"
            response.raw = io.BytesIO(f"{request.url} in {timeout} s for Åby".encode())
            return response

    session = requests.Session()
    session.mount("https://", EchoAdapter())
    result = HttpEndpoint("https://weather.invalid/now", session)(
        Request(7, 1, 2.5, API_KEY)
    )
    assert (result.status, result.wait_seconds) == (429, 3)
    assert (
        result.body
        == "https://weather.invalid/now?id=7&appid=made+up%2Fkey in 2.5 s for Åby"
    )


def make_stub_endpoint(handler) -> HttpEndpoint:
    """Create an HTTP endpoint whose requests are served in-process by `handler(url)`."""

    class StubAdapter(requests.adapters.BaseAdapter):
        def send(self, request, **_):
            response = requests.Response()
            response.status_code, headers, body = handler(request.url)
            response.headers.update(headers)
            response.raw = io.BytesIO(body.encode())
            return response

    session = requests.Session()
    session.mount("https://", StubAdapter())
    return HttpEndpoint("https://weather.invalid/now", session)


@pytest.mark.parametrize(
    ("header", "wait"),
    [("120", 120), ("Thu, 01 Jan 1970 00:10:00 GMT", 500), ("soon", 1)],
)
def test_full_retry_after_delay_also_applies_to_next_city(monkeypatch, header, wait):
    delays = []
    clock = SimpleNamespace(
        sleep=delays.append, monotonic=lambda: 0.0, time=lambda: 100.0
    )
    monkeypatch.setattr("skymart.sources.endpoint.time", clock)
    endpoint = make_stub_endpoint(lambda _: (429, {"Retry-After": header}, ""))
    worker = PollWorker(endpoint, API_KEY, PollPolicy(max_attempts=2), lanes=1)
    for _ in range(2):
        list(worker.attempts(POLLED_FIELDS))
    assert delays == [wait] * (2 if header == "soon" else 3)


def test_live_poll_sends_one_request_per_valid_city(spark, tmp_path):
    append_input_file(
        tmp_path, inputs.CITIES, [{"id": "7"}, {"id": " 07"}, {"id": "8"}, {"id": "x"}]
    )
    endpoint = make_stub_endpoint(lambda url: (200, {}, url))
    result_df = live_endpoint_poll(
        spark, str(tmp_path), endpoint=endpoint, api_key=API_KEY
    )
    assert collect_sorted_tuples(
        result_df, "city_id", "requests", "body", "failed"
    ) == [
        (city_id, 1, f"https://weather.invalid/now?id={city_id}&appid=***", False)
        for city_id in (7, 8)
    ]


def test_live_poll_reports_error_when_url_is_unset(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    append_input_file(tmp_path, inputs.CITIES, [{"id": "7"}])
    result_df = live_endpoint_poll(spark, str(tmp_path))
    assert collect_sorted_tuples(result_df, "city_id", "status", "error", "failed") == [
        (7, None, f"not sent: {URL_ENV_VAR} is not set", True)
    ]


@pytest.mark.parametrize(
    "limits", [{"max_attempts": 0}, {"lanes": 0}, {"backoff_seconds": -1}]
)
def test_poll_policy_rejects_invalid_limits(limits):
    with pytest.raises(ValueError, match="limits"):
        PollPolicy(**limits)
