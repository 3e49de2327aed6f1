"""Building small funding tables by hand, and looking at results and files."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from carrylens.operators.frames import create_local_df
from carrylens.schema import FUNDING_SCHEMA
from carrylens.sources.folder import Folder


def parse_utc_timestamp(text: str) -> datetime:
    """A UTC time; a bare time of day is on 1 January 2024."""
    full = text if "-" in text else f"2024-01-01 {text}"
    return datetime.fromisoformat(full).replace(tzinfo=UTC)


def make_funding_row(
    time: str | datetime, venue: str, symbol: str, rate: float, hours: int = 8, **more
) -> tuple:
    """A liquid funding row; ``more`` overrides columns by name."""
    values = {
        "ts_utc": parse_utc_timestamp(time) if isinstance(time, str) else time,
        "exchange": venue,
        "symbol_canonical": symbol,
        "funding_rate": rate,
        "funding_interval_h": hours,
        "open_interest_usd": 5e6,
        "volume_24h_usd": 9e6,
        "apy_norm": rate * (8760 / hours),
        **more,
    }
    return tuple(values.get(name) for name in FUNDING_SCHEMA.names)


def make_apy_row(
    time: str | datetime, apy: float, venue: str = "a", symbol: str = "S", **more
) -> tuple:
    """A funding row given by its APY."""
    return make_funding_row(time, venue, symbol, apy / 1095, apy_norm=apy, **more)


def create_funding_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, FUNDING_SCHEMA)


def values(rows: DataFrame, *names: str) -> list:
    """The rows in order, with times in UTC: tuples of the named columns, or bare values of one."""
    records = rows.select(*(names or rows.columns)).toArrow().to_pylist()
    return [
        record[names[0]] if len(names) == 1 else tuple(record.values())
        for record in records
    ]


def read_data_files(root: Path) -> dict[str, bytes]:
    """The content of every data file of a day-partitioned table, by relative path."""
    files = sorted(root.glob("year=*/month=*/day=*/*.parquet"))
    return {str(file.relative_to(root)): file.read_bytes() for file in files}


class Stopped(Exception):
    """Stands in for a process that is killed."""


@contextmanager
def stopping_at_move(number: int, into: str = "") -> Iterator[None]:
    """Let a block die just before its n-th rename whose target has ``into`` in its address."""
    real_move, moves = Folder.move, []

    def move(folder: Folder, source: str, target: str) -> None:
        if into in folder.url(target):
            moves.append(target)
        if len(moves) >= number:
            raise Stopped(target)
        real_move(folder, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as failure:
        patch.setattr(Folder, "move", move)
        yield
    assert failure.type is Stopped or Stopped.__name__ in str(
        failure.value
    ), failure.value
