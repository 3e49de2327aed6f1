"""Small helpers that control where and how often a DataFrame is computed."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carrylens.session import checkpointed

MAX_LOCAL_ROWS = 20_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, without predicate pushdown re-evaluating them.

    Spark pushes a filter below a projection by inlining the projected expressions. It cannot do
    this for generator output, so the columns are passed through a single-row generator.
    """
    single_row = array(struct(*columns))
    return df.withColumns(columns).select(*df.columns, inline(single_row))


def repartition_to_cores(df: DataFrame, *, source: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if ``source`` has fewer partitions.

    Use before expensive work: JSON compresses so well that a file too small to split can take
    minutes to parse. The shuffle is skipped for large inputs that already have enough partitions.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if source.rdd.getNumPartitions() < n_cores else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(df: DataFrame, max_local_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Materialize an aggregate with narrow rows and truncate its lineage.

    A result of up to ``max_local_rows`` rows becomes a local relation, which Spark broadcasts
    based on its exact size. A larger result is checkpointed and joined like any other table.
    """
    head = df.limit(max_local_rows + 1).toArrow()
    if head.num_rows > max_local_rows:
        return checkpointed(df)
    return df.sparkSession.createDataFrame(head, df.schema)
