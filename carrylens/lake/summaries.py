"""Small summary tables, updated incrementally so that reports don't have to rescan the history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    xxhash64,
    zeroifnull,
)

from carrylens.config import EXTREME_APY
from carrylens.functions.clock import utc_day
from carrylens.functions.numbers import finite_or_null, is_finite
from carrylens.schema import (
    BIGINT,
    BINARY,
    DATE,
    DOUBLE,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from carrylens.session import cached
from carrylens.sources.days import collect_distinct_days
from carrylens.sources.table import Table

# 2 ** 14 registers cap the sketch size at 16 kB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

TOTALS_SCHEMA = columns(
    exchange=STRING,
    symbol_canonical=STRING,
    observations=BIGINT,
    anomalous=BIGINT,
    apy_min=DOUBLE,
    apy_max=DOUBLE,
    abs_apy_sum=DOUBLE,
    last=columns(last_ts=TIMESTAMP, apy_last=DOUBLE),
)
_SYMBOL_SKETCHES_SCHEMA = columns(
    exchange=STRING, utc_day=DATE, rows_total=BIGINT, symbols=BINARY
)


def abs_apy_sum() -> Column:
    """Sum the finite absolute APYs as a control total for reconciling copies of the history."""
    return zeroifnull(F.sum(F.abs(finite_or_null("apy_norm")))).alias("abs_apy_sum")


def compute_series_totals(funding_df: DataFrame, period: Column) -> DataFrame:
    """Aggregate finite APYs by series and period into the ``TOTALS_SCHEMA`` columns."""
    apy = col("apy_norm")
    observation = struct(col("ts_utc").alias("last_ts"), apy.alias("apy_last"))
    return (
        funding_df.where(is_finite(apy))
        .groupBy("symbol_canonical", "exchange", period)
        .agg(
            count("*").alias("observations"),
            count_if(F.abs(apy) >= EXTREME_APY).alias("anomalous"),
            F.min(apy).alias("apy_min"),
            F.max(apy).alias("apy_max"),
            abs_apy_sum(),
            F.max(observation).alias("last"),
        )
    )


def _aggregate_by_day(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("symbol_canonical", "exchange", "utc_day").agg(
        F.sum("observations").alias("observations"),
        F.sum("anomalous").alias("anomalous"),
        F.sum("abs_apy_sum").alias("abs_apy_sum"),
        F.min("apy_min").alias("apy_min"),
        F.max("apy_max").alias("apy_max"),
        F.max("last").alias("last"),
    )


class DailySummary:
    """Summary table with one row per UTC day and series, independent of batch boundaries and order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(
            spark, root, columns(columns(utc_day=DATE), TOTALS_SCHEMA), "utc_day"
        )

    def merge(self, funding_df: DataFrame, *, batch: str) -> None:
        """Merge a batch into the affected days, unless its batch ID is already committed."""
        if self.table.has_committed(batch):
            return
        with cached(
            compute_series_totals(funding_df, utc_day("ts_utc").alias("utc_day"))
        ) as updates_df:
            existing_df = self.table.read_for_update(
                collect_distinct_days(updates_df, "utc_day")
            )
            totals_df = _aggregate_by_day(
                existing_df.select(*updates_df.columns).unionByName(updates_df)
            )
            self.table.commit(
                self.table.clustered(totals_df), batch=batch, replaces=existing_df
            )

    def restate(
        self, days: Sequence[date], partial_totals_df: DataFrame, *, batch: str
    ) -> None:
        """Overwrite ``days`` by aggregating partial totals, which must fully cover those days."""
        existing_df = self.table.read_for_update(days)
        self.table.commit(
            self.table.clustered(_aggregate_by_day(partial_totals_df)),
            batch=batch,
            replaces=existing_df,
        )

    def read(self) -> DataFrame:
        """Return counts and the min, max, mean absolute and latest finite APY per day and series."""
        return self.table.read().select(
            "utc_day",
            *SERIES_KEY,
            "observations",
            "anomalous",
            "apy_min",
            "apy_max",
            (col("abs_apy_sum") / col("observations")).alias("abs_apy_mean"),
            "last.*",
        )


class SymbolSketches:
    """One HyperLogLog sketch of symbols per venue and UTC day, mergeable across days."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, _SYMBOL_SKETCHES_SCHEMA)

    def merge(self, funding_df: DataFrame, *, batch: str | None = None) -> None:
        """Merge a batch into the sketches, unless its batch ID is already committed."""
        updates_df = funding_df.groupBy(
            "exchange", utc_day("ts_utc").alias("utc_day")
        ).agg(
            count("*").alias("rows_total"),
            # Hash first so that empty symbols are counted; the sketch skips empty strings.
            hll_sketch_agg(xxhash64("symbol_canonical"), _HLL_LG_CONFIG_K).alias(
                "symbols"
            ),
        )
        existing_df = self.table.read_for_update()
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy("exchange", "utc_day")
            .agg(
                F.sum("rows_total").alias("rows_total"),
                hll_union_agg("symbols").alias("symbols"),
            )
        )
        self.table.commit(merged_df, batch=batch, replaces=existing_df)

    def read(self) -> DataFrame:
        """Estimate daily and cumulative distinct symbol counts per venue using only the sketches."""
        cumulative_sketch = hll_union_agg("symbols").over(
            Window.partitionBy("exchange").orderBy("utc_day")
        )
        return self.table.read().select(
            "exchange",
            "utc_day",
            "rows_total",
            hll_sketch_estimate("symbols").alias("symbols_that_day"),
            hll_sketch_estimate(cumulative_sketch).alias("symbols_to_date"),
        )
