"""Tests for name service requests and labelling job output. All responses are synthetic."""

import io
import threading
import time
import urllib.error
import urllib.request
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from reelmart.plans.labelling.fetching import fetch_replies, write_labelled_actors
from reelmart.sources.name_service import NameService
from tests.support import to_multiset, collect_as_dict, make_df, session_settings

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)


def make_gender_response(gender):
    return '{"data":{"FGNL":{"gender":"%s"}}}' % gender


def keys(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "lookup_key string")


def ask(spark, service, *values):
    return service.ask(
        keys(spark, *values).withColumn("request", F.col("lookup_key"))
    ).collect()


def make_recording_service(log_path, **service_options):
    """Return a stub service that logs each call to a file and uses the key as the status code."""

    def handle_request(key):
        with open(log_path, "a") as file:
            file.write(key + "\n")
        return int(key), f"reply {key}"

    return NameService(handle_request, tasks=2, pause=0, **service_options)


def count_logged_calls(log_path):
    return Counter(log_path.read_text().split())


def test_retries_only_transient_errors_and_does_not_refetch_on_read(
    spark, warehouse, tmp_path
):
    log_path = tmp_path / "calls"
    expected = {"200": 200, "404": 404, "429": 429, "503": 503, "raises": None}
    responses_df = fetch_replies(
        keys(spark, *expected), make_recording_service(log_path), warehouse
    )
    assert collect_as_dict(responses_df, "lookup_key", "status") == expected
    assert collect_as_dict(responses_df, "lookup_key", "body")["503"] == "reply 503"
    assert count_logged_calls(log_path) == {
        "200": 1,
        "404": 1,
        "429": 3,
        "503": 3,
        "raises": 3,
    }


def test_restart_fetches_only_keys_without_stored_responses(spark, warehouse, tmp_path):
    log_path = tmp_path / "calls"
    service = make_recording_service(log_path, attempts=1)
    all_keys_df = keys(spark, "200", "500", "404")
    fetch_replies(keys(spark, "200", "500"), service, warehouse, keys_per_write=1)
    assert fetch_replies(all_keys_df, service, warehouse).count() == 3
    assert count_logged_calls(log_path) == {"200": 1, "500": 1, "404": 1}
    fetch_replies(all_keys_df, service, warehouse, retry_failed=True)
    assert count_logged_calls(log_path) == {"200": 1, "500": 2, "404": 2}


def test_hung_request_times_out(spark):
    service = NameService(lambda key: time.sleep(600), tasks=1, timeout=0.1, pause=0)
    assert to_multiset(
        service.ask(keys(spark, "a").withColumn("request", F.lit("a")))
    ) == to_multiset([("a", None, None)])


def test_requests_respect_concurrency_limit(spark):
    active_threads = set()

    def handle_request(key):
        active_threads.add(threading.get_ident())
        time.sleep(0.05)
        concurrency = len(active_threads)
        active_threads.remove(threading.get_ident())
        return 200, str(concurrency)

    requests_df = keys(spark, *map(str, range(20))).withColumn(
        "request", F.col("lookup_key")
    )
    responses = (
        NameService(handle_request, tasks=1, calls_per_task=3)
        .ask(requests_df)
        .collect()
    )
    assert max(int(response.body) for response in responses) == 3


def test_worker_threads_are_reused_across_requests(spark):
    threads = set()

    def handle_request(key):
        threads.add(threading.current_thread())
        return 503, str(len(threads))

    responses = ask(
        spark,
        NameService(handle_request, tasks=1, calls_per_task=3, pause=0),
        *map(str, range(200)),
    )
    assert len(responses) == 200
    assert max(int(response.body) for response in responses) <= 3


def test_late_response_does_not_overwrite_retry_response(spark):
    threads = []

    def handle_request(key):
        threads.append(threading.current_thread())
        if len(threads) > 1:
            threads[0].join()
            return 200, "retried"
        while len(threads) == 1:
            time.sleep(0.01)
        return 200, "too late"

    assert to_multiset(
        ask(spark, NameService(handle_request, tasks=1, timeout=1, pause=0), "a")
    ) == to_multiset([("a", 200, "retried")])


def test_retry_delay_does_not_count_toward_timeout(spark):
    statuses = iter([503, 200])
    service = NameService(
        lambda key: (next(statuses), ""), tasks=1, timeout=0.5, attempts=2, pause=1
    )
    assert to_multiset(ask(spark, service, "a")) == to_multiset([("a", 200, "")])


def test_worker_is_reused_after_timed_out_request_finishes(spark):
    delays = iter([0.8, 0, 0, 0])

    def handle_request(key):
        time.sleep(next(delays))
        return 200, key

    responses = ask(
        spark,
        NameService(handle_request, tasks=1, calls_per_task=1, timeout=0.6, pause=0),
        *"abc",
    )
    assert to_multiset(responses) == to_multiset((key, 200, key) for key in "abc")


def test_hung_requests_block_workers_across_batches(spark):
    service = NameService(
        lambda key: time.sleep(600), tasks=1, calls_per_task=2, timeout=0.1, attempts=1
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert [response.status for response in ask(spark, service, *"abcde")] == [
            None,
            None,
        ]


def test_null_empty_and_duplicate_keys_are_all_requested(spark):
    responses = ask(
        spark,
        NameService(lambda key: (200, key.upper()), tasks=2, pause=0),
        None,
        "",
        "a",
        "a",
    )
    assert to_multiset(responses) == to_multiset(
        [(None, None, None), ("", 200, ""), ("a", 200, "A"), ("a", 200, "A")]
    )


def test_http_errors_are_returned_as_responses(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", {}, io.BytesIO(f"wait {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    service = NameService.over_http("https://names.example/{}", timeout=2)
    assert service.call("https://names.example/Mono") == (503, "wait 2")


def test_service_with_url_template_receives_urls(spark, warehouse):
    service = NameService(lambda url: (200, url), "https://names.example/{}", tasks=1)
    assert (
        fetch_replies(keys(spark, "A+&"), service, warehouse).first().body
        == "https://names.example/A+%26"
    )


def test_keys_blocked_by_hung_requests_are_not_logged_until_fetched_on_restart(
    spark, warehouse, tmp_path
):
    log_path = tmp_path / "calls"
    names = [f"Name{i}" for i in range(40)]
    actors_df = make_df(
        spark,
        "star_actors",
        [(i, name, None, None, "stored") for i, name in enumerate(names)],
    )

    def run_labelling(hanging):
        hang_flags = iter([False] * 6 + [hanging] * 4 + [False] * 99)

        def handle_request(key):
            with open(log_path, "a") as file:
                file.write(key + "\n")
            time.sleep(600 * next(hang_flags))
            return 200, make_gender_response("male")

        service = NameService(
            handle_request, tasks=1, calls_per_task=4, timeout=0.5, pause=0
        )
        return to_multiset(
            write_labelled_actors(actors_df, service, warehouse).select("gender")
        )

    assert run_labelling(hanging=True) == {("male",): 6, (" ",): 4, ("stored",): 30}
    assert {
        key for (key,) in warehouse.read("name_replies").select("lookup_key").collect()
    } == set(count_logged_calls(log_path))
    assert run_labelling(hanging=False) == {("male",): 36, (" ",): 4}
    assert count_logged_calls(log_path) == Counter(names)
