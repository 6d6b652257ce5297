"""Call an external name lookup service from executors, with concurrency limits, timeouts and retries."""

import sys
import threading
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from queue import Empty, SimpleQueue

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Response status and body. Both are None if the call raised an exception or timed out.
Reply = tuple[int | None, str | None]
_NO_REPLY: Reply = (None, None)
_TOO_MANY_REQUESTS = 429


@dataclass(frozen=True)
class NameService:
    """A caller-supplied service client with its concurrency and retry settings.

    Attributes:
        call: Takes a request and returns ``(status, body)``. Must be idempotent, because Spark
            retries lost tasks.
        url_template: If set, each request is this URL with ``{}`` replaced by the encoded key.
            Otherwise the request is the raw lookup key.
        tasks: Number of Spark tasks that call the service concurrently.
        calls_per_task: Maximum in-flight calls per task, including timed-out calls still running.
        timeout: Timeout in seconds, applied separately to waiting for a free slot and for the reply.
        attempts: Maximum attempts per request on transient errors.
        pause: Backoff in seconds before the first retry. Doubles with each subsequent retry.
    """

    call: Callable[[str], Reply]
    url_template: str | None = None
    tasks: int = 8
    calls_per_task: int = 4
    timeout: float = 10.0
    attempts: int = 3
    pause: float = 0.5

    @classmethod
    def over_http(
        cls, url_template: str, timeout: float = 10.0, **limits: float
    ) -> "NameService":
        """Create a client that sends HTTP GET requests."""

        def http_get(url: str) -> Reply:
            try:
                response = urllib.request.urlopen(url, timeout=timeout)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode("utf-8", "replace")

        return cls(http_get, url_template, timeout=timeout, **limits)

    def ask(self, requests: DataFrame) -> DataFrame:
        """Call the service for each ``(lookup_key, request)`` row and return ``(lookup_key, status, body)``.

        Every action on the result calls the service again, so materialize it before use. Only keys whose
        request was actually sent get a row. If hung calls occupy all of a task's slots, its remaining keys
        wait and are omitted after ``attempts`` timeouts waiting for a slot.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pool = _RequestPool(self)
            for batch in batches:
                replies = pool.ask(batch["request"].to_pylist())
                yield pa.record_batch(
                    {
                        "lookup_key": batch["lookup_key"].take(
                            pa.array(list(replies), pa.int64())
                        ),
                        "status": pa.array(
                            [status for status, _ in replies.values()], pa.int32()
                        ),
                        "body": pa.array(
                            [body for _, body in replies.values()], pa.string()
                        ),
                    }
                )

        # Pickle this module by value so executors do not need the package installed.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        partitioned_requests = requests.select("lookup_key", "request").repartition(
            self.tasks, "lookup_key"
        )
        return partitioned_requests.mapInArrow(
            fetch_partition, "lookup_key string, status int, body string"
        )


@dataclass(eq=False)
class _Attempt:
    """One attempt at the request at index ``place`` in its batch, after ``failures`` failed attempts."""

    place: int
    request: str
    failures: int = 0


class _RequestPool:
    """A per-task thread pool for service calls. Each worker holds one slot and makes calls sequentially.

    The task thread starts the workers and enforces their deadlines. A timed-out call holds its slot
    until it returns. The first thread to remove an attempt from ``_open`` determines its reply.
    """

    def __init__(self, service: NameService) -> None:
        if service.calls_per_task < 1:
            raise ValueError("calls_per_task must be at least 1")
        self._service = service
        self._working: set[threading.Thread] = set()
        self._hung: set[threading.Thread] = set()
        self._ended: SimpleQueue[threading.Thread] = SimpleQueue()
        self._waiting: deque[_Attempt] = deque()
        self._open: dict[_Attempt, tuple[float, threading.Thread]] = {}
        self._replies: dict[int, Reply] = {}

    def ask(self, requests: list[str]) -> dict[int, Reply]:
        """Send the requests and return the last reply for each one that got a slot, keyed by index."""
        self._waiting = deque(
            _Attempt(index, request) for index, request in enumerate(requests)
        )
        self._replies = {}
        slot_timeouts = 0
        while (
            self._working or self._waiting
        ) and slot_timeouts < self._service.attempts:
            if (
                self._waiting
                and len(self._working) + len(self._hung) < self._service.calls_per_task
            ):
                thread = threading.Thread(target=self._keep_calling, daemon=True)
                self._working.add(thread)
                thread.start()
            elif self._working:
                self._watch_deadlines()
            elif not self._slot_frees_within(self._service.timeout):
                slot_timeouts += 1
                # While the service is unresponsive, drop retries and keep only unsent requests queued.
                self._waiting = deque(
                    attempt for attempt in self._waiting if not attempt.failures
                )
        return self._replies

    def _slot_frees_within(self, seconds: float) -> bool:
        """Wait for a worker to exit and release its slot. Return False on timeout."""
        try:
            thread = self._ended.get(timeout=max(seconds, 0))
        except Empty:
            return False
        self._working.discard(thread)
        self._hung.discard(thread)
        return True

    def _watch_deadlines(self) -> None:
        """Wait for a free slot or the next deadline, then time out any overdue calls."""
        time_left = (
            deadline - time.monotonic() for deadline, _ in self._open.copy().values()
        )
        self._slot_frees_within(min(time_left, default=self._service.timeout))
        for attempt, (deadline, thread) in self._open.copy().items():
            if deadline <= time.monotonic() and self._open.pop(attempt, None):
                self._working.remove(thread)
                self._hung.add(thread)
                self._settle(attempt, _NO_REPLY)

    def _keep_calling(self) -> None:
        """Process queued attempts until the queue is empty or one of this worker's calls times out."""
        thread = threading.current_thread()
        try:
            while attempt := self._next_attempt():
                if attempt.failures and self._service.pause:
                    time.sleep(self._service.pause * 2 ** (attempt.failures - 1))
                self._open[attempt] = (time.monotonic() + self._service.timeout, thread)
                try:
                    reply = self._service.call(attempt.request)
                except (
                    BaseException
                ):  # The key must get a result even if the client exits or is cancelled.
                    reply = _NO_REPLY
                if not self._open.pop(attempt, None):
                    break
                self._settle(attempt, reply)
        finally:
            self._ended.put(thread)

    def _next_attempt(self) -> _Attempt | None:
        try:
            return self._waiting.popleft()
        except IndexError:
            return None

    def _settle(self, attempt: _Attempt, reply: Reply | None) -> None:
        """Record the reply. On a transient error with attempts left, put a retry at the front of the queue."""
        if reply:
            self._replies[attempt.place] = reply
        status, _ = reply or _NO_REPLY
        is_retryable = status is None or status >= 500 or status == _TOO_MANY_REQUESTS
        if is_retryable and attempt.failures + 1 < self._service.attempts:
            self._waiting.appendleft(
                _Attempt(attempt.place, attempt.request, attempt.failures + 1)
            )
