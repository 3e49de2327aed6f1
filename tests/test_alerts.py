"""Tests for alert creation and delivery. Senders and credentials are fake; nothing is sent."""

from unittest.mock import Mock
from urllib.parse import parse_qs
from uuid import uuid4

import pytest
from pyspark.sql.functions import lit

from carrylens.alerts import push
from carrylens.alerts.delivery import Receipts, deliver_alerts
from carrylens.alerts.outbox import Outbox, build_alerts
from carrylens.catalog import QUERIES
from carrylens.radar.current import breakeven_epochs
from carrylens.statements import expand_subqueries
from tests.compare import query_duckdb, assert_same_rows
from tests.rows import (
    parse_utc_timestamp,
    create_funding_df,
    make_apy_row,
    stopping_at_move,
    values,
)

NOW = parse_utc_timestamp("12:00:00.123456")


@pytest.fixture
def ranked(spark):
    legs = [("a", "UP", 3.0), ("a", "DOWN", -3.0), ("a", "SLOW", 0.1)]
    legs += [("b", symbol, 0.0) for _, symbol, _ in legs]
    rows = [make_apy_row("12:00", apy, venue, symbol) for venue, symbol, apy in legs]
    return breakeven_epochs(create_funding_df(spark, *rows), now=NOW)


@pytest.fixture
def phone(tmp_path):
    """Return a fake sender that appends messages to a file, and a function that reads them back."""
    messages_path = tmp_path / "messages.txt"
    messages_path.touch()

    def send(title: str, message: str, priority: int) -> None:
        with messages_path.open("a") as messages_file:
            print(f"{title}: {message}", file=messages_file)

    return send, lambda: messages_path.read_text().splitlines()


def test_alerts_cover_fast_breakeven_pairs_and_mention_symbol_and_venues(
    spark, sample_dir
):
    alerts_df = QUERIES["breakeven_alerts"](spark, sample_dir)
    expected_sql = """SELECT *, ${newest_tick} AS alert_ts, 0 AS priority
               FROM ${breakeven_epochs} WHERE breakeven_epochs <= 3"""
    assert_same_rows(
        alerts_df.drop("title", "message"),
        query_duckdb(expand_subqueries(expected_sql), sample_dir),
    )
    for alert in alerts_df.collect():
        assert alert.symbol_canonical in alert.title
        assert alert.short_venue in alert.message and alert.long_venue in alert.message


def test_outbox_post_is_idempotent_per_timestamp(spark, ranked, tmp_path):
    outbox = Outbox(spark, tmp_path)
    for now in (NOW, NOW, parse_utc_timestamp("12:01")):
        assert sorted(values(outbox.post(ranked, now=now), "symbol_canonical")) == [
            "DOWN",
            "UP",
        ]
    assert outbox.read().count() == 4


def test_delivery_skips_without_credentials_retries_failures_and_never_resends(
    spark, ranked, tmp_path
):
    alerts_df = Outbox(spark, tmp_path / "outbox").post(ranked, now=NOW)
    receipts = Receipts(spark, tmp_path / "receipts")
    messages_path = tmp_path / "phone.txt"

    def send(title: str, message: str, priority: int) -> None:
        if "DOWN" in title:
            raise TimeoutError("no answer")
        with messages_path.open("a") as messages_file:
            print(title, file=messages_file)

    def deliver(sender) -> list[tuple]:
        outcomes_df = deliver_alerts(alerts_df, receipts, sender, max_attempts=2)
        return sorted(values(outcomes_df, "symbol_canonical", "status", "detail"))

    expected_failure = ("DOWN", "failed", "TimeoutError: no answer")
    assert [status for _, status, _ in deliver(None)] == ["skipped", "skipped"]
    assert deliver(send) == [expected_failure, ("UP", "sent", None)]
    assert deliver(send) == [expected_failure]
    assert deliver(send) == []
    assert messages_path.read_text() == "UP repays in 0.9 epochs\n"


def test_alert_is_resent_when_updated_to_new_venue_pair(spark, ranked, phone, tmp_path):
    (send, read_messages), receipts = phone, Receipts(spark, tmp_path / "receipts")
    for short_venue in ("a", "c", "c", "a"):
        pair_df = ranked.where("symbol_canonical = 'UP'").withColumn(
            "short_venue", lit(short_venue)
        )
        deliver_alerts(
            build_alerts(pair_df, lit(parse_utc_timestamp("12:00"))), receipts, send
        )
    assert [message.partition(": ")[2] for message in read_messages()] == [
        "Go short on a and long on b.",
        "Go short on c and long on b.",
    ]


def test_late_alert_is_sent_unless_expiry_is_set(spark, ranked, phone, tmp_path):
    (send, read_messages), alerts_df = phone, Outbox(spark, tmp_path / "outbox").post(
        ranked, now=NOW
    )
    strict_receipts = Receipts(spark, tmp_path / "strict")
    expired_df = deliver_alerts(
        alerts_df, strict_receipts, send, expire_before=parse_utc_timestamp("15:00")
    )
    assert (
        values(expired_df, "status") == ["expired", "expired"] and read_messages() == []
    )
    assert deliver_alerts(alerts_df, strict_receipts, send).isEmpty()
    deliver_alerts(alerts_df, Receipts(spark, tmp_path / "patient"), send)
    assert len(read_messages()) == 2


def test_retry_after_crash_resends_only_in_flight_chunk(spark, phone, tmp_path):
    (send, read_messages), receipts = phone, Receipts(spark, tmp_path / "receipts")
    rows = [
        make_apy_row("12:00", apy, venue, f"S{n}")
        for n in range(20)
        for venue, apy in (("a", 3), ("b", 0))
    ]
    alerts_df = build_alerts(
        breakeven_epochs(create_funding_df(spark, *rows), now=NOW),
        lit(parse_utc_timestamp("12:00")),
    )
    with stopping_at_move(4, into="_pending"):
        deliver_alerts(alerts_df, receipts, send, alerts_per_chunk=5)
    receipt_count = receipts.read().count()
    assert 10 < receipt_count < 20 == len(read_messages())
    deliver_alerts(alerts_df, receipts, send, alerts_per_chunk=5)
    assert len(read_messages()) == 20 + (20 - receipt_count)


def test_deliver_alerts_query_is_idempotent(
    spark, sample_dir, phone, tmp_path, monkeypatch
):
    (send, read_messages), tables_dir = phone, tmp_path / f"tables-{uuid4().hex}"
    # Receipts persist across sessions, so each test run needs a unique tables path.
    tables_dir.symlink_to(sample_dir)
    monkeypatch.setattr(push.PhonePush, "from_environment", lambda: send)
    sent_count = QUERIES["deliver_alerts"](spark, str(tables_dir)).count()
    assert QUERIES["deliver_alerts"](spark, str(tables_dir)).isEmpty()
    assert len(read_messages()) == sent_count > 0


def test_phone_push_requires_both_credentials_and_posts_form_data(monkeypatch):
    environment = {push.USER_KEY_ENV_VAR: "made-up-user"}
    assert push.PhonePush.from_environment(environment) is None
    send = push.PhonePush.from_environment(
        environment | {push.APP_TOKEN_ENV_VAR: "made-up-token"}
    )
    assert "made-up" not in repr(send)

    monkeypatch.setattr(push, "urlopen", Mock())
    send("雲 & more", "text", 1)
    url, body, _ = push.urlopen.call_args.args
    assert url == push.MESSAGES_URL
    assert parse_qs(body.decode()) == {
        "user": ["made-up-user"],
        "token": ["made-up-token"],
        "title": ["雲 & more"],
        "message": ["text"],
        "priority": ["1"],
    }
