"""Helpers for reading and writing intermediate tables and packing rows into structs."""

from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from carrylens.session import using_setting, new_work_dir

_WRITE_SPARK_CONF = {
    # The operators rely on AQE to handle skewed keys in plain lookup joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers process a few megabytes at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A written table survives executor loss, so its upstream shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored at ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def write_and_reload(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    The table is created under ``base_dir``, which defaults to the shared work directory.
    """
    spark = df.sparkSession
    path = f"{base_dir}/{uuid4().hex}" if base_dir else new_work_dir(spark, "corpus")
    with ExitStack() as stack:
        for setting in _WRITE_SPARK_CONF.items():
            stack.enter_context(using_setting(spark, *setting))
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
