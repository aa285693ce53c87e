"""Executor-side API client that sends per-city requests with rate limiting and retries."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import mktime_tz, parsedate_tz
from typing import Any
from urllib.parse import quote_plus

import requests
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKERS_PER_CORE = 4


@dataclass(frozen=True)
class Request:
    """A single request attempt for a city. `row` holds all columns of the input row."""

    city_id: int
    attempt: int
    timeout_seconds: float
    api_key: str = field(repr=False)
    row: Mapping[str, Any] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Response:
    """The result of a request attempt.

    An endpoint sets `final` to mark the response as non-retryable, and `wait_seconds` if the
    service specifies a delay before the next request.
    """

    status: int | None
    body: str | None = None
    error: str | None = None
    final: bool = False
    wait_seconds: float = 0.0

    @property
    def worth_retrying(self) -> bool:
        is_transient = (
            self.status is None or self.status == 429 or 500 <= self.status <= 599
        )
        return is_transient and not self.final


Endpoint = Callable[[Request], Response]


@dataclass(frozen=True)
class PollPolicy:
    """Retry, rate limit and concurrency settings for a poll.

    `lanes` is the maximum number of concurrent requests; by default, a few per cluster core.
    `requests_per_second` is the rate limit across all workers, including retries.
    `max_wait_seconds` caps the exponential backoff, but not a delay requested by the service.
    """

    max_attempts: int = 3
    timeout_seconds: float = 10.0
    backoff_seconds: float = 1.0
    max_wait_seconds: float = 60.0
    requests_per_second: float | None = None
    lanes: int | None = None

    def __post_init__(self) -> None:
        limits = (
            self.max_attempts,
            self.timeout_seconds,
            self.requests_per_second,
            self.lanes,
        )
        delays = (self.backoff_seconds, self.max_wait_seconds)
        if min(delays) < 0 or any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError(f"limits must be positive: {self}")


class HttpEndpoint:
    """HTTP client for a current-weather API that takes the city as `id` and the key as `appid`.

    Each worker gets its own copy of `session`, so it reuses one connection for its requests.
    """

    def __init__(self, url: str, session: requests.Session | None = None):
        self.url = url
        self.session = session or requests.Session()

    def __call__(self, request: Request) -> Response:
        query = {"id": request.city_id, "appid": request.api_key}
        response = self.session.get(
            self.url, params=query, timeout=request.timeout_seconds
        )
        body = response.content.decode("utf-8", errors="replace")
        retry_after = _parse_retry_after(
            response.headers.get("Retry-After", "").strip()
        )
        return Response(response.status_code, body, wait_seconds=retry_after)


@dataclass(frozen=True)
class UnconfiguredEndpoint:
    """Placeholder endpoint that fails every request with `reason`, without sending it."""

    reason: str

    def __call__(self, request: Request) -> Response:
        return Response(None, error=f"not sent: {self.reason}", final=True)


class PollWorker:
    """A rate-limited worker that sends one request at a time.

    Each of n workers gets 1/n of the rate limit, so the cluster stays within it without
    coordination. A worker also waits before its first request, so a restarted task cannot burst.
    """

    def __init__(
        self, endpoint: Endpoint, api_key: str, policy: PollPolicy, lanes: int
    ):
        self.endpoint = endpoint
        self.api_key = api_key
        self.key_spellings = (quote_plus(api_key), api_key) if api_key else ()
        self.policy = policy
        self.interval = (
            lanes / policy.requests_per_second if policy.requests_per_second else 0.0
        )
        self.last_sent = time.monotonic()
        self.owed_wait = 0.0  # Retry-After delay from the previous city's last attempt.

    def attempts(self, row: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        """Poll one city, retrying transient failures up to the limit, and yield every attempt."""
        backoff = self.owed_wait
        for attempt in range(1, self.policy.max_attempts + 1):
            if delay := max(backoff, self.last_sent + self.interval - time.monotonic()):
                time.sleep(delay)
            self.last_sent, requested_at = time.monotonic(), datetime.now(UTC)
            response = self._ask(row, attempt)
            self.owed_wait = response.wait_seconds
            yield {
                "load_run_id": row["load_run_id"],
                "city_id": row["city_id"],
                "attempt": attempt,
                "requested_at": requested_at,
                "latency_ms": int((time.monotonic() - self.last_sent) * 1000),
                "status": response.status,
                "body": self._without_key(response.body),
                "error": self._without_key(response.error),
            }
            if not response.worth_retrying:
                return
            exp_backoff = self.policy.backoff_seconds * 2 ** (attempt - 1)
            backoff = max(
                min(exp_backoff, self.policy.max_wait_seconds), response.wait_seconds
            )

    def _ask(self, row: Mapping[str, Any], attempt: int) -> Response:
        request = Request(
            row["city_id"], attempt, self.policy.timeout_seconds, self.api_key, row
        )
        try:
            return self.endpoint(request)
        except Exception as error:
            # Record the exception as a failed response so one city cannot abort the whole poll.
            return Response(None, error=f"{type(error).__name__}: {error}")

    def _without_key(self, text: str | None) -> str | None:
        for key_variant in self.key_spellings:
            text = text and text.replace(key_variant, "***")
        return text


def dispatch_requests(
    rows: Sequence[Mapping[str, Any]], lanes: Sequence[PollWorker]
) -> list[dict[str, Any]]:
    """Return all attempts for `rows`. Workers share one iterator, so a slow one blocks no other."""
    pending_rows = iter(rows)

    def run_worker(worker: PollWorker) -> list[dict[str, Any]]:
        return [attempt for row in pending_rows for attempt in worker.attempts(row)]

    with ThreadPoolExecutor(len(lanes)) as pool:
        return [
            attempt for attempts in pool.map(run_worker, lanes) for attempt in attempts
        ]


def _parse_retry_after(retry_after: str) -> float:
    """Parse a `Retry-After` header, given as seconds or an HTTP date, into a delay in seconds."""
    if retry_after.isdecimal():
        return int(retry_after)
    retry_at = parsedate_tz(retry_after)
    return max(mktime_tz(retry_at) - time.time(), 0) if retry_at else 0
