"""Tests for parsing venue payloads. All payloads here, including corrupt ones, are synthetic."""

import json
import math
import shutil

import pytest
from pyspark.sql.functions import col

from carrylens.catalog import QUERIES
from carrylens.ingest import feeds, intervals, logs, markets, polls
from carrylens.ingest.canonical import to_canonical_rows
from carrylens.operators.frames import create_local_df
from carrylens.schema import (
    MARKETS_SCHEMA,
    POLLS_SCHEMA,
    RAW_OPEN_INTEREST_SCHEMA,
    RAW_RATES_SCHEMA,
    RAW_TICKERS_SCHEMA,
)
from carrylens.sources.inputs import Feeds, Inputs
from carrylens.sources.landing import land_polls, read_polls
from tests.compare import assert_same_rows
from tests.rows import parse_utc_timestamp, values

# Each case is (info payload, expected interval in hours, whether the default interval is used).
INTERVAL_CASES = [
    ('{"interval": 4}', 4, False),
    ('{"interval": 8}', 8, False),
    ('{"interval": 4.9}', 4, False),
    ('{"interval": 2e0}', 2, False),
    ('{"interval": true}', 1, False),
    ('{"fundingIntervalHours": " +02 "}', 2, False),
    ('{"fundingInterval": "PT4H"}', 4, False),
    ('{"funding_interval_hours": "8h, 1 Hour when capped"}', 1, False),
    ('{"fundingIntervalHours": 1, "interval": "4h"}', 4, False),
    ('{"interval": 3, "fundingInterval": "2h"}', 2, False),
    ('{"interval": null, "fundingInterval": 1}', 1, False),
    ('{"interval": "12h"}', 2, False),
    ('{"interval": "4.0"}', 8, True),
    ('{"interval": "true"}', 8, True),
    ('{"interval": -4}', 8, True),
    ('{"Interval": 4}', 8, True),
    ('{"fundingInterval": 240}', 8, True),
    ('{"interval": 4', 8, True),
    ('{"interval": 4}}', 8, True),
    ('{"interval": 4}]', 8, True),
    ('{"interval": 4}, {"interval": 2}', 8, True),
    ('[{"interval": 4}]', 8, True),
    (None, 8, True),
]


def create_feed_df(spark, schema, *records: dict):
    defaults = {
        "exchange": "a",
        "poll_ts_ms": 0,
        "symbol_key": "S",
        "symbol": "S",
        "funding_rate": 0.0,
    }
    rows = [
        [
            ({"record_id": record_id} | defaults | record).get(name)
            for name in schema.names
        ]
        for record_id, record in enumerate(records)
    ]
    return create_local_df(spark, rows, schema)


def test_intervals_are_parsed_leniently(spark):
    rates_df = create_feed_df(
        spark, RAW_RATES_SCHEMA, *[{"info": info} for info, *_ in INTERVAL_CASES]
    )
    actual = values(
        intervals.infer_funding_intervals(rates_df), "funding_interval_h", "defaulted"
    )
    assert actual == [(hours, defaulted) for _, hours, defaulted in INTERVAL_CASES]


def test_strict_parsing_does_not_match_suffix_of_longer_number(spark):
    info_payloads = [
        '{"interval": "PT4H"}',
        '{"interval": "12h"}',
        '{"interval": "24h", "fundingInterval": 1}',
    ]
    audit_df = intervals.audit_strict_intervals(
        create_feed_df(
            spark, RAW_RATES_SCHEMA, *[{"info": info} for info in info_payloads]
        )
    )
    assert values(audit_df, "lenient_h", "strict_h", "strict_defaulted") == [
        (2, 8, True),
        (4, 1, False),
    ]


@pytest.mark.parametrize(("strict", "hours"), [(False, 4), (True, 8)])
def test_canonicalize_feeds_supports_strict_interval_parsing(spark, strict, hours):
    rates_df = create_feed_df(spark, RAW_RATES_SCHEMA, {"info": '{"interval": "24h"}'})
    raw_feeds = Feeds(
        rates_df,
        create_feed_df(spark, RAW_TICKERS_SCHEMA),
        create_feed_df(spark, RAW_OPEN_INTEREST_SCHEMA),
    )
    canonical_df = feeds.canonicalize_feeds(raw_feeds, strict_intervals=strict)
    assert values(canonical_df, "funding_interval_h") == [hours]


@pytest.mark.parametrize(
    ("fields", "column", "expected"),
    [
        ({"open_interest_value": 0.0, "mark_price": 50.0}, "open_interest_usd", 0.0),
        (
            {"open_interest_value": math.nan, "mark_price": 50.0},
            "open_interest_usd",
            500.0,
        ),
        ({"mark_price": 0.0}, "open_interest_usd", None),
        ({"next_funding_rate": 0.0, "predicted_rate": 2e-4}, "predicted_rate", 2e-4),
        ({"next_funding_rate": 0.0}, "predicted_rate", None),
        ({"predicted_rate": 0.0}, "predicted_rate", 0.0),
        (
            {"funding_timestamp": 0, "next_funding_timestamp": 0},
            "next_funding_ts",
            parse_utc_timestamp("1970-01-01"),
        ),
        (
            {"funding_timestamp": 10**15, "next_funding_timestamp": 5},
            "next_funding_ts",
            None,
        ),
    ],
)
def test_zero_is_treated_as_missing_only_in_some_fields(
    spark, fields, column, expected
):
    record = {"open_interest_amount": 10.0, **fields}
    raw_feeds = Feeds(
        *(
            create_feed_df(spark, schema, record)
            for schema in (
                RAW_RATES_SCHEMA,
                RAW_TICKERS_SCHEMA,
                RAW_OPEN_INTEREST_SCHEMA,
            )
        )
    )
    assert values(feeds.canonicalize_feeds(raw_feeds), column) == [expected]


def test_later_invalid_record_supersedes_earlier_valid_record(spark):
    rates_df = create_feed_df(
        spark, RAW_RATES_SCHEMA, {}, {"funding_rate": None}, {"symbol_key": "other"}
    )
    raw_feeds = Feeds(
        rates_df,
        create_feed_df(spark, RAW_TICKERS_SCHEMA),
        create_feed_df(spark, RAW_OPEN_INTEREST_SCHEMA),
    )
    assert feeds.canonicalize_feeds(raw_feeds).count() == 1
    assert values(
        feeds.ingest_counts(raw_feeds), "records", "symbol_keys", "rows_usable"
    ) == [(3, 2, 1)]


def test_missing_enrichment_feeds_are_treated_as_empty(spark, awkward_dir, tmp_path):
    shutil.copy(Inputs(spark, awkward_dir).path("raw_rates"), tmp_path)
    rates_only_df, enriched_df = (
        QUERIES["canonicalize_feeds"](spark, tables_dir)
        for tables_dir in (str(tmp_path), awkward_dir)
    )
    assert (
        values(rates_only_df, "volume_24h_usd", "open_interest_usd")
        == [(None, None)] * enriched_df.count()
    )


def test_market_defaults_to_active_when_flag_is_absent(spark):
    swap_fields = {"swap": True, "linear": True, "settle": "USDT"}
    variants = {
        "silent": {},
        "on": {"active": True},
        "null": {"active": None},
        "text": {"swap": "true"},
    }
    market_rows = [
        ("a", json.dumps({"symbol": name, **swap_fields, **overrides}))
        for name, overrides in variants.items()
    ]
    eligible_df = markets.get_eligible_markets(
        create_local_df(spark, market_rows, MARKETS_SCHEMA)
    )
    assert sorted(values(eligible_df, "symbol")) == ["on", "silent"]


def test_malformed_body_or_entry_does_not_affect_valid_entries(spark):
    rates = {
        "good": {"symbol": "S", "fundingRate": "0"},
        "text": "halted",
        "nameless": {"symbol": 7},
        "rateless": {"symbol": "S", "fundingRate": None},
        "junk": {"symbol": "S", "fundingRate": "NaN"},
    }
    poll = (
        1,
        "a",
        0,
        parse_utc_timestamp("00:00"),
        json.dumps(rates),
        '{"good": {"quoteVolume": 5}}',
        '{"good": {',
    )
    entries_df = polls.unpack_polls(create_local_df(spark, [poll], POLLS_SCHEMA))
    assert values(to_canonical_rows(entries_df), "funding_rate", "volume_24h_usd") == [
        (0.0, 5.0)
    ]
    assert sorted(
        values(polls.extract_faults(entries_df), "symbol_key", "reason", "payload")
    ) == [
        ("", "bad_body", '{"good": {'),
        ("junk", "bad_rate", '{"fundingRate":"NaN","symbol":"S"}'),
        ("nameless", "no_symbol", '{"symbol":7}'),
        ("rateless", "no_rate", '{"fundingRate":null,"symbol":"S"}'),
        ("text", "not_object", '"halted"'),
    ]


def test_every_entry_is_accepted_or_quarantined_and_never_both(
    spark, awkward_dir, tmp_path
):
    polls_df = Inputs(spark, awkward_dir).read("polls")
    polls.split_into_feeds(polls_df, f"{tmp_path}/all")
    quarantined_df = polls.quarantine_faults(polls_df, f"{tmp_path}/sorted").where(
        "reason <> 'bad_body'"
    )
    key_cols = ["poll_id", "symbol_key"]
    for feed in polls.FEEDS:
        all_df, accepted_df = (
            spark.read.parquet(f"{tmp_path}/{subdir}/{feed}")
            for subdir in ("all", "sorted")
        )
        rejected_df = quarantined_df.where(col("feed") == feed)
        assert not accepted_df.isEmpty() and not rejected_df.isEmpty()
        assert_same_rows(
            accepted_df.select(key_cols).union(rejected_df.select(key_cols)),
            all_df.select(key_cols),
        )


def test_polls_round_trip_through_json_lines(spark, awkward_dir, tmp_path):
    polls_df = Inputs(spark, awkward_dir).read("polls")
    land_polls(polls_df, str(tmp_path))
    assert_same_rows(read_polls(spark, str(tmp_path)), polls_df)


def test_every_log_line_is_counted_or_reported_as_unparsed(spark, awkward_dir):
    lines_df = Inputs(spark, awkward_dir).read("collector_logs")
    parsed_df = logs.parse_logs(lines_df)
    event_count = sum(values(logs.count_daily_events(parsed_df), "line_count"))
    assert (
        0 < event_count == lines_df.count() - logs.get_unparsed_lines(parsed_df).count()
    )


def test_suggested_overrides_match_manual_overrides(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    manual_df = inputs.read("interval_overrides").join(
        inputs.read("venues"), "exchange", "left_semi"
    )
    suggested_df = QUERIES["suggest_interval_overrides"](spark, inputs.tables_dir)
    assert_same_rows(suggested_df.select(manual_df.columns), manual_df)


@pytest.mark.parametrize(
    "junk", [',"x":1', '},{"x":1', "}] junk", ',"x"', "] junk", ',{"x":1}']
)
def test_json_object_with_trailing_garbage_is_rejected(spark, junk):
    body = '{"K":{"symbol":"K","fundingRate":0.001}}' + junk
    entries_df = polls.unpack_polls(
        create_local_df(spark, [(1, "a", 0, None, body, None, None)], POLLS_SCHEMA)
    )
    assert values(polls.extract_faults(entries_df), "feed", "reason", "payload") == [
        ("rates", "bad_body", body)
    ]
    assert to_canonical_rows(entries_df).isEmpty()

    market_json = '{"symbol":"S","swap":true,"linear":true,"settle":"USDT"}'
    markets_df = create_local_df(
        spark, [("whole", market_json), ("torn", market_json + junk)], MARKETS_SCHEMA
    )
    assert values(markets.get_eligible_markets(markets_df), "exchange") == ["whole"]

    rates_df = create_feed_df(
        spark, RAW_RATES_SCHEMA, {"info": '{"interval":4}' + junk}
    )
    assert values(intervals.infer_funding_intervals(rates_df)) == [(0, 8, True)]
