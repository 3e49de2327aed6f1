"""Schemas for the funding history and its source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
DOUBLE = DoubleType()
TINYINT = ByteType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns without casting. Raise if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema.names)


FUNDING_SCHEMA = columns(
    ts_utc=TIMESTAMP,
    exchange=STRING,
    symbol_canonical=STRING,
    funding_rate=DOUBLE,
    funding_interval_h=TINYINT,
    predicted_rate=DOUBLE,
    next_funding_ts=TIMESTAMP,
    mark_price=DOUBLE,
    index_price=DOUBLE,
    open_interest_usd=DOUBLE,
    volume_24h_usd=DOUBLE,
    apy_norm=DOUBLE,
)

SERIES_KEY = ("exchange", "symbol_canonical")

# Tie-breakers, in priority order, for picking the latest row when a series has several with the
# same timestamp. Values are ordered descending, with nulls last.
QUOTE_COLUMNS = tuple(
    name for name in FUNDING_SCHEMA.names if name not in ("ts_utc", *SERIES_KEY)
)

DOUBLE_COLUMNS = tuple(
    field.name for field in FUNDING_SCHEMA if field.dataType == DOUBLE
)

POLLS_SCHEMA = columns(
    poll_id=BIGINT,
    exchange=STRING,
    poll_ts_ms=BIGINT,
    landed_at=TIMESTAMP,
    rates=STRING,
    tickers=STRING,
    open_interest=STRING,
)

FEED_KEY = ("exchange", "poll_ts_ms", "symbol_key")

_FEED_RECORD_SCHEMA = columns(
    record_id=BIGINT, exchange=STRING, poll_ts_ms=BIGINT, symbol_key=STRING
)

RAW_RATES_SCHEMA = columns(
    _FEED_RECORD_SCHEMA,
    symbol=STRING,
    funding_rate=DOUBLE,
    next_funding_rate=DOUBLE,
    predicted_rate=DOUBLE,
    funding_timestamp=BIGINT,
    next_funding_timestamp=BIGINT,
    mark_price=DOUBLE,
    index_price=DOUBLE,
    info=STRING,
)

RAW_TICKERS_SCHEMA = columns(_FEED_RECORD_SCHEMA, quote_volume=DOUBLE)

RAW_OPEN_INTEREST_SCHEMA = columns(
    _FEED_RECORD_SCHEMA, open_interest_value=DOUBLE, open_interest_amount=DOUBLE
)

MARKETS_SCHEMA = columns(exchange=STRING, market=STRING)

COLLECTOR_LOGS_SCHEMA = columns(line_id=BIGINT, log_line=STRING)

VENUES_SCHEMA = columns(
    exchange=STRING,
    enabled=BOOLEAN,
    has_batch_rates=BOOLEAN,
    has_single_rate=BOOLEAN,
    has_open_interest=BOOLEAN,
)

VENUE_FEES_SCHEMA = columns(exchange=STRING, taker_fee=DOUBLE)

PAIR_COSTS_SCHEMA = columns(
    short_venue=STRING, long_venue=STRING, basis_cost_bps=DOUBLE
)

INTERVAL_OVERRIDES_SCHEMA = columns(
    exchange=STRING, info_key=STRING, units_per_hour=BIGINT
)
