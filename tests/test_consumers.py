"""Event consumer tests. The invalid messages are synthetic."""

from __future__ import annotations

import json
import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from unittest.mock import DEFAULT, patch

import pytest

from cartilha.bronze.retention import list_expired_partitions, advance_retention_cutoff
from cartilha.bronze.store import event_table
from cartilha.schema import EVENT_FIELDS, INBOX
from cartilha.sources.dataset import Dataset
from cartilha.streaming.consumer import Consumer, dead_letter_table
from cartilha.streaming.inbox import read_json_lines
from cartilha.streaming.messages import is_valid, judge
from cartilha.streaming.replay import replay_dead_letters
from cartilha.streaming.retries import RetryingConsumer, RetryPolicy
from cartilha.streaming.strict import (
    BatchRefused,
    StrictConsumer,
    altered_message_table,
)
from tests.support.awkward import with_edge_case_rows
from tests.support.rows import (
    add_file,
    make_dataframe,
    make_message,
    payload,
    write_tables,
)
from tests.support.spark import (
    SimulatedCrash,
    list_data_files,
    settings,
    stopping_at,
    values,
)
from tests.support.sql import assert_same_rows, select

# Payloads with their expected validation error under the event schema and under the widened schema.
VALIDATION_CASES = [
    (payload(caderno=None, proficiencia=7, peso_aluno=1e-3), None, None),
    (" \t\r\n", "blank", "blank"),
    ("\N{NO-BREAK SPACE}", "malformed", "malformed"),
    (payload()[:-9], "malformed", "malformed"),
    (f"[{payload()}]", "malformed", "malformed"),
    (payload(without="caderno"), "missing_field", None),
    (payload(without="ano", Ano=2025), "missing_field", "null_required"),
    (payload(extra={"ano": None}), "unknown_field", None),
    (payload(extra=1, ano="2025"), "unknown_field", "bad_type"),
    (payload(None, ano="2025"), "null_required", "null_required"),
    *(
        (payload(ano=year), "bad_type", "bad_type")
        for year in (2025.0, 2**31, True, [2025])
    ),
    *(
        (payload(peso_aluno=weight), "bad_type", "bad_type")
        for weight in ("1", False, {}, [1], 10**400)
    ),
    *(
        (payload(rede=network), "bad_type", "bad_type")
        for network in (1, True, ["a"], {})
    ),
    (payload(event_ts="2026-03-01T00:00:00"), "bad_type", "bad_type"),
    (payload(event_date="2026-02-30"), "bad_type", "bad_type"),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends messages to the inbox and returns the inbox as a stream."""

    def append_messages(*messages):
        add_file(tmp_path / "feed", INBOX, list(messages))
        return Dataset(spark, str(tmp_path / "feed")).stream(INBOX)

    return append_messages


def _get_ingested_ids(lake):
    return values(event_table(lake).read(), "message_id")


def _get_dead_letters(lake):
    return values(dead_letter_table(lake).read(), "message_id", "reason")


@pytest.mark.parametrize("widened", [False, True])
def test_reports_first_validation_error_per_message(spark, widened):
    messages_df = make_dataframe(
        spark,
        INBOX,
        [make_message(index, case[0]) for index, case in enumerate(VALIDATION_CASES)],
    )
    actual = values(judge(messages_df, widened), "message_id", "fault")
    assert actual == [
        (index, case[1 + widened]) for index, case in enumerate(VALIDATION_CASES)
    ]


def _reference_is_valid(text):
    try:
        pairs = json.loads(text, object_pairs_hook=list)
        event = dict(pairs)
        assert sorted(key for key, _ in pairs) == sorted(EVENT_FIELDS)
        assert type(event["ano"]) is int and math.isfinite(
            event["proficiencia"] + event["peso_aluno"]
        )
        assert (
            date.fromisoformat(event["event_date"]).isoformat() == event["event_date"]
        )
        assert (
            datetime.fromisoformat(event["event_ts"]).isoformat() == event["event_ts"]
        )
    except (AssertionError, ValueError):
        return False
    return True


def test_fuzzed_payload_validation_matches_python_reference(spark):
    rng, payloads = random.Random(5), []
    valid_payload = payload(
        rede=None, proficiencia=-10.5e-7, event_ts="2026-03-01T10:20:30-03:30"
    )
    for _ in range(5_000):
        start = rng.randrange(len(valid_payload) + 1)
        noise = rng.choice(["", *'"\\,:{}-+.0e \t\f\n\x1fé'])
        payloads.append(
            valid_payload[:start] + noise + valid_payload[start + rng.randrange(2) :]
        )
    valid_df = judge(
        make_dataframe(
            spark,
            INBOX,
            [make_message(index, text) for index, text in enumerate(payloads)],
        )
    ).filter(is_valid())
    assert values(valid_df, "payload") == sorted(filter(_reference_is_valid, payloads))


def test_consumer_resumes_and_writes_each_message_exactly_once(lake, deliver):
    assert (
        Consumer(lake).consume(
            deliver(
                make_message(1, payload("a")), make_message(2, "{"), make_message(3, "")
            )
        )
        == 1
    )
    inbox = deliver(
        make_message(4, payload("a")),
        make_message(5, payload("a"), "b2"),
        make_message(6, payload("b")),
    )
    with stopping_at("cartilha.streaming.consumer.Consumer.set_aside"):
        Consumer(lake).consume(inbox)
    files_before_restart = list_data_files(event_table(lake).path)
    assert (Consumer(lake).consume(inbox), Consumer(lake).consume(inbox)) == (2, 0)
    assert (
        _get_ingested_ids(lake) == [1, 5, 6]
        and list_data_files(event_table(lake).path) == files_before_restart
    )
    assert _get_dead_letters(lake) == [(2, "malformed"), (4, "duplicate_event_id")]
    assert [
        len(list_expired_partitions(event_table(lake), day))
        for day in (date(2027, 2, 28), date(2027, 3, 1))
    ] == [0, 2]


def test_restart_with_widened_schema_loses_no_messages(lake, deliver):
    inbox = deliver(
        make_message(1, payload("a")), make_message(2, payload("b", extra=1))
    )
    with stopping_at("cartilha.streaming.consumer.Consumer.set_aside"):
        Consumer(lake).consume(inbox)
    assert Consumer(lake, widened=True).consume(inbox) == 2
    assert (_get_ingested_ids(lake), _get_dead_letters(lake)) == ([1, 2], [])


def test_deduplication_keeps_first_occurrence_across_file_splits(spark, lake, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = [payload(str(n % 20), caderno=str(n)) for n in range(60)]
    (tmp_path / "inbox" / "events.jsonl").write_text(
        "\n".join([*lines, "", "not json"])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert (
            Consumer(lake).consume(read_json_lines(spark, str(tmp_path / "inbox")))
            == 20
        )
    assert sorted(map(int, values(event_table(lake).read(), "caderno"))) == list(
        range(20)
    )
    assert [reason for _, reason in _get_dead_letters(lake)] == [
        "duplicate_event_id"
    ] * 40 + ["malformed"]
    first_id, *other_ids = _get_ingested_ids(lake)
    assert first_id % 2**32 == 0 and other_ids == [
        first_id + offset for offset in range(1, 20)
    ]


@pytest.mark.parametrize("kind", [Consumer, StrictConsumer])
def test_outcomes_are_independent_of_message_order_micro_batching_and_restarts(
    spark, lake, tmp_path, data_root, kind
):
    messages = with_edge_case_rows(data_root / "sf0.001")[INBOX]
    shuffled = random.Random(6).sample(messages, len(messages))
    input_dir = write_tables(tmp_path / "tables")
    add_file(
        input_dir,
        INBOX,
        [
            *shuffled[::2],
            make_message(-1, payload("a"), "repeats"),
            make_message(-3, payload(), "broken"),
        ],
    )
    add_file(
        input_dir,
        INBOX,
        [
            *shuffled[1::2],
            make_message(-2, payload("a"), "repeats"),
            make_message(-4, "{", "broken"),
        ],
    )
    add_file(input_dir, INBOX, [make_message(-5, payload("c"), "sound")])
    inbox = Dataset(spark, input_dir).stream(INBOX, files_per_batch=1)
    with patch(
        "cartilha.streaming.consumer.judge",
        wraps=judge,
        side_effect=[DEFAULT, DEFAULT, SimulatedCrash],
    ):
        with pytest.raises(SimulatedCrash):
            kind(lake).consume(inbox)
    kind(lake).consume(inbox)

    strict_outcome_expr = "if(accepted, 'landed', coalesce(fault, 'batch_refused'))"
    outcomes_query = f"""
        SELECT message_id, {strict_outcome_expr if kind is StrictConsumer else "outcome"} AS reason
        FROM judged_messages JOIN stream_batch_verdicts USING (batch_id) WHERE outcome <> 'blank'
    """
    ingested_df = (
        event_table(lake).read().selectExpr("message_id", "'landed' AS reason")
    )
    assert_same_rows(
        ingested_df.union(dead_letter_table(lake).read()[ingested_df.columns]),
        select(input_dir, outcomes_query),
    )


def test_strict_consumer_preserves_raw_payload_on_type_mismatch(lake, deliver):
    bad_type_payload = payload("b", ano="x", event_date="2026-02-30")
    assert (
        StrictConsumer(lake).consume(
            deliver(make_message(1, payload("a")), make_message(2, bad_type_payload))
        )
        == 2
    )
    assert values(
        altered_message_table(lake).read(), "message_id", "reason", "payload"
    ) == [(2, "bad_type", bad_type_payload)]
    advance_retention_cutoff(lake, date(2027, 3, 1))
    assert _get_ingested_ids(lake) == []


def _wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_running_consumer_ingests_new_messages_and_retries_while_idle(lake, deliver):
    now = 0
    consumer = RetryingConsumer(
        lake, policy=RetryPolicy(max_attempts=2), clock=lambda: now
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            consumer.consume,
            deliver(make_message(1, payload("a")), make_message(2, "{")),
            every=0.1,
        )
        try:
            _wait_until(lambda: consumer.next_due() == 10)
            deliver(make_message(3, payload("b")))
            _wait_until(lambda: consumer.landed_so_far() == 2)
            now = 10
            _wait_until(lambda: consumer.next_due() is None)
        finally:
            consumer.stop()
    assert (future.result(), _get_ingested_ids(lake), _get_dead_letters(lake)) == (
        2,
        [1, 3],
        [(2, "malformed")],
    )


def test_dead_letter_replay_recovers_each_event_once(lake, deliver):
    payloads = [
        payload("a"),
        payload("a", extra=1),
        payload("b", extra=1),
        payload("b", without="rede"),
        "{",
    ]
    Consumer(lake).consume(
        deliver(*(make_message(index, text) for index, text in enumerate(payloads)))
    )
    first_replay, second_replay = (
        [
            outcome
            for _, outcome in values(replay_dead_letters(lake), "message_id", "outcome")
        ]
        for _ in range(2)
    )
    assert first_replay == [
        "already_landed",
        "recovered",
        "already_landed",
        "still_invalid",
    ]
    assert second_replay == ["already_landed"] * 3 + ["still_invalid"]
    assert _get_ingested_ids(lake) == [0, 2]
    assert values(lake.silver.read("alunos"), "event_id") == ["b"]


def test_strict_consumer_ingests_no_events_from_rejected_batch(lake, deliver):
    inbox = deliver(
        make_message(1, payload("a"), "good"),
        make_message(2, payload("b"), "bad"),
        make_message(3, "{", "bad"),
    )
    for _ in range(2):
        with pytest.raises(BatchRefused, match="bad"):
            StrictConsumer(lake, stop_on_refusal=True).consume(inbox)
    assert _get_ingested_ids(lake) == []
    assert StrictConsumer(lake).consume(inbox) == 1
    assert (_get_ingested_ids(lake), _get_dead_letters(lake)) == (
        [1],
        [(2, "batch_refused"), (3, "malformed")],
    )


def test_switching_consumer_type_does_not_reprocess_messages(lake, deliver):
    for index, consumer_cls in enumerate(
        (RetryingConsumer, Consumer, StrictConsumer, Consumer, StrictConsumer)
    ):
        assert (
            consumer_cls(lake).consume(
                deliver(make_message(index, payload(str(index)), f"b{index}"))
            )
            == 1
        )
    assert _get_ingested_ids(lake) == list(range(5))
    assert values(StrictConsumer(lake).verdicts(), "batch_id") == ["b2", "b4"]


def test_retry_backoff_doubles_from_ten_seconds_up_to_ten_minutes():
    assert [RetryPolicy().wait_after(attempt) for attempt in range(1, 9)] == [
        10,
        20,
        40,
        80,
        160,
        320,
        600,
        600,
    ]


def test_failed_messages_are_retried_when_due_and_dead_lettered_after_max_attempts(
    lake, deliver
):
    def make_consumer(widened=False):
        return RetryingConsumer(
            lake, policy=RetryPolicy(max_attempts=3), widened=widened, clock=lambda: 0
        )

    inbox = deliver(
        make_message(1, payload("a")),
        make_message(2, payload("b", extra=1)),
        make_message(3, "{"),
        make_message(4, " "),
    )
    with patch.object(Consumer, "land", side_effect=OSError("storage is down")):
        assert make_consumer().consume(inbox) == 0
    assert (
        make_consumer().next_due(),
        make_consumer().retry_due(9),
        make_consumer().retry_due(10),
    ) == (10, 0, 1)
    assert (
        make_consumer().next_due(),
        make_consumer(widened=True).retry_due(30),
        make_consumer().next_due(),
    ) == (30, 1, None)
    assert (_get_ingested_ids(lake), _get_dead_letters(lake)) == (
        [1, 2],
        [(3, "malformed")],
    )
    actual = values(
        make_consumer().outcomes(),
        "message_id",
        "outcome",
        "attempts",
        "backoff_seconds",
    )
    assert actual == [
        (1, "delivered", 2, 10),
        (2, "delivered", 3, 30),
        (3, "dead_lettered", 3, 30),
    ]
