"""Keyed tables whose rows can be updated or deleted long after they were published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from carrylens.operators.frames import union_by_name
from carrylens.schema import BIGINT, BOOLEAN, columns
from carrylens.sources.days import Span
from carrylens.sources.table import Table


class VersionedTable:
    """One current row per key, stored as a day-partitioned changelog of numbered revisions.

    Only changed rows are appended, so write cost scales with the changes rather than the table
    size, and consumers of ``changes`` never see duplicates. Late data can revise any key at any
    time, which would require unbounded state in a streaming state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        time_col: str,
    ) -> None:
        self.schema = schema
        self.key = list(key)
        self.log = Table(
            spark, root, columns(schema, revision=BIGINT, withdrawn=BOOLEAN), time_col
        )
        self._values = [name for name in schema.names if name not in key]

    def changes(self) -> DataFrame:
        """Return the full changelog, with ``revision`` and the ``withdrawn`` tombstone flag."""
        return self.log.read().select(*self.log.schema.names)

    def read(
        self, spans: Sequence[Span] | None = None, *, among: DataFrame | None = None
    ) -> DataFrame:
        """Return current rows, optionally filtered by ``spans`` and partial keys in ``among``."""
        latest_df = (
            self._revisions(spans, among)
            .groupBy(*self.key)
            .agg(F.max("old").alias("old"))
        )
        active_df = latest_df.where(~col("old.withdrawn")).select(
            *self.key, "old.content.*"
        )
        return active_df.select(*self.schema.names)

    def revise(
        self,
        spans: Sequence[Span],
        df: DataFrame,
        *,
        among: DataFrame | None = None,
        batch: str | None = None,
    ) -> None:
        """Upsert ``df`` and tombstone the keys missing from it, within ``spans`` and ``among``.

        Revisions with a timestamp outside the spans are neither read nor changed.
        """
        self.log.finish_pending()
        incoming_df = df.select(*self.key, struct(*self._values).alias("new"))
        comparison_df = (
            union_by_name([self._revisions(spans, among), incoming_df])
            .groupBy(*self.key)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        )
        old, new = col("old"), col("new")
        changes_df = comparison_df.where(
            ~new.eqNullSafe(when(~old.withdrawn, old.content))
        ).select(
            *self.key,
            *[coalesce(new, old.content)[name].alias(name) for name in self._values],
            (coalesce(old.revision, lit(0)) + 1).alias("revision"),
            new.isNull().alias("withdrawn"),
        )
        self.log.commit(self.log.clustered(changes_df), batch=batch)

    def _revisions(
        self, spans: Sequence[Span] | None, among: DataFrame | None
    ) -> DataFrame:
        log_df = self.log.read() if spans is None else self.log.read_spans(spans)
        if among is not None:
            log_df = log_df.join(among, among.columns, "left_semi")
        content = struct(*self._values).alias("content")
        return log_df.select(
            *self.key, struct("revision", "withdrawn", content).alias("old")
        )
