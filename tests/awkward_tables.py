"""Small synthetic input tables with many ties, boundary values and malformed records.

Values are drawn from small pools, so equal timestamps, equal rates and values exactly on a
threshold are common. The date range crosses a month boundary and a daylight saving transition.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from carrylens.sources.inputs import SCHEMAS

START = datetime(2024, 10, 31, 21, tzinfo=UTC)
END = datetime(2024, 11, 4, 0, 2, tzinfo=UTC)

VENUES = ["alpha", "beta", "Beta", "gamma", "delta", "ünknown"]
SYMBOLS = [
    "AAA/USDT:USDT",
    "aaa/USDT:USDT",
    "AAA/USDT:USDT ",
    "雲/USD:雲",
    "\U0001f315'\"",
    "Ａ",
    "",
]
INVALID_DOUBLES = [None, math.nan, math.inf, -math.inf]
APYS = [0.0, 0.1095, 0.25, 0.3, 0.5, 0.5, 1.0, 2.0, 7.3, -0.25, -0.5, -1.0, -4.0]
VOLUMES = [2e6, 2e6, 5e5, 1e7, 1e7, 3e7, 3e7, 3e7, 3e7, 1999999.0, -5.0, None, math.nan]
OPEN_INTERESTS = [1e6, 1e6, 4e6, 4e6, 4e6, 4e6, 999999.0, 0.0, -1.0, None, math.inf]
PRICES = [100.0] * 12 + [
    100.01,
    100.02,
    99.99,
    95.0,
    105.0,
    250.0,
    0.0,
    -1.0,
    *INVALID_DOUBLES,
]

INFO_PAYLOADS = [
    {},
    {"interval": 4},
    {"interval": 4.9},
    {"interval": -4},
    {"interval": 0.5},
    {"interval": 1e30},
    {"interval": True},
    {"interval": False, "fundingInterval": "2H"},
    {"interval": "true"},
    {"interval": "4.0"},
    {"interval": " +04 "},
    {"interval": "12h", "fundingIntervalHours": 1},
    {"interval": "0.4h"},
    {"interval": "48 hours or 1h"},
    {"interval": ["4h"]},
    {"interval": {"every": "2 HOURS"}},
    {"interval": None, "funding_interval_hours": "PT1H"},
    {"Interval": 2, "nested": {"interval": 1}},
    {"fundingInterval": 240},
    {"fundingInterval": 60.0},
    {"fundingInterval": "120"},
    {"fundingInterval": "120.0"},
    {"fundingInterval": 480, "cycle.ms": 3600000},
    {"fundingInterval": True, "cycle.ms": "7200000"},
]
MALFORMED_PAYLOADS = [
    "",
    "[]",
    "null",
    "7",
    '"{}"',
    "<html>",
    '{"interval": 4',
    '{"interval": 4} x',
    "{}{}",
]
INVALID_JSON_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1,250",
    "1d",
    "0x1p3",
    True,
    [1],
    {"v": 1},
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "funding": _generate_funding(rng),
        "polls": _generate_polls(rng),
        **_generate_feeds(rng),
        "markets": _generate_markets(rng),
        "collector_logs": _generate_logs(rng),
        "venues": [
            ("alpha", True, True, True, True),
            ("beta", True, None, True, None),
            ("gamma", True, False, None, False),
            ("delta", False, True, True, True),
            ("silent", True, False, True, True),
        ],
        "venue_fees": [("alpha", 0.0), ("beta", 0.001), ("nowhere", 0.01)],
        "pair_costs": [
            ("alpha", "beta", 0.0),
            ("beta", "alpha", 12.5),
            ("gamma", "alpha", 2.0),
        ],
        "interval_overrides": [
            ("alpha", "fundingInterval", 60),
            ("beta", "cycle.ms", 3600000),
        ],
    }


def _to_epoch_millis(timestamp: datetime) -> int:
    return round(timestamp.timestamp() * 1000)


def _generate_ticks(rng: random.Random) -> list[datetime]:
    """Generate timestamps clustered on and around hour boundaries, with one long gap."""
    hours = [START + timedelta(hours=offset) for offset in range(76)]
    gap_start = rng.randrange(70)
    del hours[gap_start : gap_start + rng.choice([1, 3, 30])]
    offsets_ms = [
        -300_001,
        -300_000,
        -180_000,
        -45_000,
        -1,
        0,
        1,
        120_000,
        300_000,
        1_700_000,
    ]
    ticks = [
        hour + timedelta(milliseconds=offset)
        for hour in hours
        for offset in rng.sample(
            offsets_ms, 9 if hour.hour == 0 else rng.choice([0, 1, 2, 4])
        )
    ]
    return sorted(tick for tick in ticks if tick <= END)


def _generate_payout_time(
    rng: random.Random, tick: datetime, interval_hours: int
) -> datetime | None:
    scheduled_time = tick.replace(hour=0, minute=0, second=0, microsecond=0)
    scheduled_time += timedelta(
        hours=(tick.hour // interval_hours + 1) * interval_hours
    )
    edge_cases = [
        None,
        tick,
        tick + timedelta(hours=8),
        tick + timedelta(hours=8, milliseconds=1),
    ]
    edge_cases.append(datetime(1970, 1, 21, tzinfo=UTC))
    return scheduled_time if rng.random() < 0.9 else rng.choice(edge_cases)


def _generate_funding(rng: random.Random) -> list[tuple]:
    rows = []
    for venue in VENUES:
        ticks = _generate_ticks(rng)
        for symbol in rng.sample(SYMBOLS, 5):
            change_probability = rng.choice([0.1, 0.4])
            apy = rng.choice(APYS)
            interval_hours = rng.choice([1, 2, 4, 8])
            mark_price = 100.0
            for tick in ticks[: rng.choice([None, None, None, None, -7, 60])]:
                for _ in range(rng.choice([1, 1, 1, 1, 2, 4])):
                    if rng.random() < change_probability:
                        apy = rng.choice(APYS)
                        mark_price = rng.choice(PRICES)
                    if rng.random() < 0.03:
                        interval_hours = rng.choice([1, 2, 4, 8])
                    rate = (
                        rng.choice(INVALID_DOUBLES[1:])
                        if rng.random() < 0.04
                        else apy / (8760 / interval_hours)
                    )
                    row = (
                        *(tick, venue, symbol, rate, interval_hours),
                        rng.choice([0.0, rate, -1e-4, *INVALID_DOUBLES]),
                        _generate_payout_time(rng, tick, interval_hours),
                        *(mark_price, rng.choice([100.0] * 40 + PRICES)),
                        *(
                            rng.choice(OPEN_INTERESTS),
                            rng.choice(VOLUMES),
                            rate * (8760 / interval_hours),
                        ),
                    )
                    rows += [row] * rng.choice([1] * 12 + [2, 7])
    rows.append((END, "alpha", "ONLY/NAN", math.nan, 8, *[None] * 6, math.nan))
    rng.shuffle(rows)
    return rows


def _generate_feeds(rng: random.Random) -> dict[str, list[tuple]]:
    ticks = [
        _to_epoch_millis(END) + offset
        for offset in (-300_000, -120_001, -120_000, 0, 20_000, 45_000)
    ]
    cutoff_ms = _to_epoch_millis(datetime(2201, 1, 1, tzinfo=UTC))
    payout_times = [
        None,
        0,
        -5,
        _to_epoch_millis(END),
        _to_epoch_millis(END) // 1000,
        cutoff_ms - 1,
        cutoff_ms,
        2**63 - 1,
    ]
    info_payloads = [*map(json.dumps, INFO_PAYLOADS), *MALFORMED_PAYLOADS, None]

    def generate_records(values_fn) -> list[tuple]:
        keys = [
            (venue, tick, key) for venue in VENUES for tick in ticks for key in SYMBOLS
        ]
        sampled_keys = rng.choices(keys, k=2 * len(keys))
        record_ids = rng.sample(range(10_000), len(sampled_keys))
        return [
            (record_id, *key, *values_fn(key[2]))
            for record_id, key in zip(record_ids, sampled_keys, strict=True)
        ]

    def generate_rate_values(key: str) -> tuple:
        return (
            rng.choice([key] * 8 + [SYMBOLS[0], "NEW/USDT:USDT", None]),
            rng.choice([apy / 1095 for apy in APYS] + INVALID_DOUBLES),
            *rng.choices([0.0, 1e-4, 2e-4, *INVALID_DOUBLES], k=2),
            *rng.choices(payout_times, k=2),
            *rng.choices(PRICES, k=2),
            rng.choice(info_payloads),
        )

    unmatched_ticker = (10_000, "gamma", ticks[-1] + 15_000, SYMBOLS[0], 5e6)
    return {
        "raw_rates": generate_records(generate_rate_values),
        "raw_tickers": [
            *generate_records(lambda key: (rng.choice(VOLUMES),)),
            unmatched_ticker,
        ],
        "raw_open_interest": generate_records(
            lambda key: rng.choices([*OPEN_INTERESTS, None], k=2)
        ),
    }


def _generate_polls(rng: random.Random) -> list[tuple]:
    def generate_entry(**pools: list) -> object:
        if rng.random() < 0.1:
            return rng.choice(
                [None, "halted", 3, [], '{"symbol": "X", "fundingRate": 1}']
            )
        return {
            name: rng.choice(pool if rng.random() < 0.75 else INVALID_JSON_NUMBERS)
            for name, pool in pools.items()
            if rng.random() < 0.92
        }

    def generate_body(**pools: list) -> str | None:
        if rng.random() < 0.2:
            return rng.choice([None, "{}", *MALFORMED_PAYLOADS])
        entries = {key: generate_entry(**pools) for key in rng.sample(SYMBOLS, 5)}
        return json.dumps(
            entries, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    rates = [0, 1e-4, -0.00025, "0.0003", "-1.5e-05", 0.30000000000000004]
    prices = [0, 100, 99.5, "101.25"]
    payout_times = [
        0,
        _to_epoch_millis(END),
        str(_to_epoch_millis(END)),
        float(_to_epoch_millis(END)),
        -1,
        1e30,
    ]
    polls = []
    for poll_id in range(120):
        tick = END - timedelta(minutes=rng.choice([0, 1, 2, 2, 3, 61, 62, 63, 3000]))
        poll = (
            *(poll_id, rng.choice(VENUES), _to_epoch_millis(tick)),
            tick
            + timedelta(
                seconds=rng.choice([-2, 1, 45, 45.001, 60, 300, 300.5, 200_000])
            ),
            generate_body(
                symbol=[*SYMBOLS, 7],
                fundingRate=rates,
                FundingRate=rates,
                nextFundingRate=rates,
                predictedRate=rates,
                fundingTimestamp=payout_times,
                nextFundingTimestamp=payout_times,
                markPrice=prices,
                indexPrice=prices,
                interval=["1h"],
                info=[*INFO_PAYLOADS, '{"interval": 1}'],
            ),
            generate_body(quoteVolume=[0, 3e6, "2000000"]),
            generate_body(
                openInterestValue=[0, 4e6, None], openInterestAmount=[0, 20, "5.5"]
            ),
        )
        polls += [poll] * rng.choice([1, 1, 1, 3])
    rng.shuffle(polls)
    return polls


def _generate_markets(rng: random.Random) -> list[tuple]:
    flags = [True] * 9 + [False, None, "true", 1]
    pools = {
        "symbol": [*SYMBOLS, "NEVER/USDT:USDT", 5, None],
        "swap": flags,
        "linear": flags,
        "settle": ["USDT"] * 6 + ["usdt", "USDC", None],
        "active": flags,
        "Active": [False],
    }
    catalog = [
        json.dumps(
            {
                name: rng.choice(pool)
                for name, pool in pools.items()
                if rng.random() < 0.9
            }
        )
        for _ in range(300)
    ]
    return [
        (rng.choice([*VENUES, "beta", "silent"]), market)
        for market in catalog + MALFORMED_PAYLOADS
    ]


def _generate_logs(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2024-11-03 23:59:59,999",
        "2024-11-04 00:00:00,000",
        "2024-03-10 02:30:00,250",
    ] * 4
    timestamps += [
        "2024-02-30 10:00:00,000",
        "2024-11-03 10:00:60,000",
        "2024-11-03 10:00:00.000",
        "",
    ]
    prefixes = ["INFO app ::"] * 8 + ["INFO  app ::", "INFO ::", ":: :: ::"]
    events = [
        "collector.tick exchange={} rows=12",
        "collector.tick exchange={} rows=007",
        "collector.tick exchange={} rows=1234567890",
        "collector.tick exchange={} rows=5 ",
        "collector.tick exchange={} rows=5\n",
        "collector.tick exchange={} rows=٣",
        "collector.tick exchange={}",
        "Collector.Tick exchange={} rows=3",
        "funding.fallback exchange={} symbols_attempted=9 symbols_ok=7",
        "funding.fallback exchange={} symbols_attempted=0 symbols_ok=0",
        "funding.fallback exchange={} symbols_attempted=9 symbols_",
        "oi.error exchange={} err_type=Timeout err=first err_type=Other\nsecond line",
        "oi.error exchange={} err_type= err=rows=4 exchange=other",
        "interval.fallback exchange={} symbol=A B  info={{'a': 1, 'b': {{'a': 2, 'c_1': 'd'}}}}",
        "interval.fallback exchange={} symbol='x': info={{}} info={{'late': 1}}",
        "interval.fallback exchange={} symbol= info=",
        "interval.fallback exchange={} symbol=A info={{'é': 1, '': 2, 'spaced' : 3}}",
        "interval.fallback exchange={} symbol=A",
        "interval.fallback exchange={} other symbol=A info={{'no': 1}}",
    ]
    lines = [
        " ".join(map(rng.choice, (timestamps, prefixes, events))).format(
            rng.choice([*VENUES[:3], ""])
        )
        for _ in range(900)
    ]
    return list(enumerate([*lines, "", " "]))
