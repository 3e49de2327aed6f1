"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from carrylens.llm.joins import join_salted
from carrylens.llm.tables import write_and_reload


def connected_components(
    pairs_df: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Map each ``doc_id`` to the smallest ID in its connected component, as ``other_id``.

    ``pairs_df`` holds undirected (``doc_id``, ``other_id``) edges and may contain duplicates. The
    smallest ID in a component has no output row. The iteration count is logarithmic in the longest
    path length. Each iteration is written under ``checkpoint_dir`` and never increases the edge count.
    Joins are salted to handle skew, since a single node can account for a third of all edges.
    """
    id_cols = ("doc_id", "other_id")
    directed_df = pairs_df.select(
        greatest(*id_cols).alias("child"), least(*id_cols).alias("parent")
    )
    edges_df = write_and_reload(
        directed_df.where(col("child") != col("parent")).distinct(), checkpoint_dir
    )
    while not _is_star_forest(edges_df):
        edges_df = write_and_reload(
            _small_star(_large_star(edges_df)).distinct(), checkpoint_dir
        )
    return edges_df.toDF(*id_cols)


def _get_min_parents(edges_df: DataFrame, key_col: str) -> DataFrame:
    return edges_df.groupBy(col("child").alias(key_col)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's children to that node's minimum parent."""
    joined_df = join_salted(
        edges_df, _get_min_parents(edges_df, "parent"), "parent", "left", by="child"
    )
    return joined_df.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    joined_df = join_salted(
        edges_df, _get_min_parents(edges_df, "child"), "child", "inner", by="parent"
    )
    return joined_df.select(new_child.alias("child"), col("lowest").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    role_count = F.sum("is_child") + F.max(1 - col("is_child"))
    return (
        endpoints_df.groupBy("node")
        .agg(role_count.alias("roles"))
        .where(col("roles") > 1)
        .isEmpty()
    )
