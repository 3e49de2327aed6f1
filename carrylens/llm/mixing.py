"""Weighted source mixing, using pivotal sampling to round each document's copy count.

A sampling rate of 1.4 gives each document one copy and a 0.4 probability of a second. Sampling
documents independently would accumulate variance and miss the target. Pivotal sampling (Deville
and Tillé, 1998) pairs two undecided documents and transfers expected word count between them until
one is decided, preserving both the total and each inclusion probability. The other document moves
on to the next pair. Pairing runs as a tree aggregation with a shuffle per level, so a task handles
at most about ``fan_in`` documents of a source at once, regardless of the source's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from carrylens.llm.tables import write_and_reload, pack_row
from carrylens.llm.text import WORD_PATTERN, count_matches, null_to_empty
from carrylens.operators.frames import union_by_name
from carrylens.operators.skew import join_lookup

MAX_COPIES = 3
FAN_IN = 256

_ROW_BITS = 33


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = docs_df.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_df = write_and_reload(
        sources_df.withColumn("serial", monotonically_increasing_id())
    )
    with_partition_df = indexed_df.withColumn("part", shiftright("serial", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        with_partition_df.groupBy("part").count().select("part", offset.alias("before"))
    )
    rank = col("before") + col("serial").bitwiseAND(2**_ROW_BITS - 1)
    weight = get(lit([float(w) for w in weights]), (rank % len(weights)).cast("int"))
    return with_partition_df.join(offsets_df, "part").select(
        "source", weight.alias("weight")
    )


class Mixture:
    """Resamples documents so that each source's word count is proportional to its weight.

    ``weights_df`` has a ``weight`` per ``source``. Sources without a positive weight are excluded,
    and null is treated as a regular source. The target word count is ``scale`` times that of the
    corpus. Each source's sampling rate is capped at ``max_copies``, and any shortfall is
    redistributed to the others by weight. Each source ends within half a document of its target.

    Sampling depends only on ``seed`` and row contents, not on order or partitioning. Texts with no
    words are never sampled. Rows with the same source, id and text get the same copy count.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        weights_df: DataFrame,
        *,
        scale: float = 1.0,
        max_copies: int = MAX_COPIES,
        seed: int = 0,
        fan_in: int = FAN_IN,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        doc_hash = xxhash64(lit(seed), "source", "doc_id", "text").alias("ticket")
        self._rows = docs_df.select(pack_row(), _source_key(), doc_hash)
        word_count = count_matches(null_to_empty("text"), WORD_PATTERN).alias("size")
        self._sizes = write_and_reload(
            docs_df.select("doc_id", "source", _source_key(), doc_hash, word_count)
        )
        self._quotas = _quotas(self._sizes, weights_df, scale, max_copies)
        self._rounded_up = _sample_extra_copies(self._sizes, self._quotas, fan_in)

    def plan(self) -> DataFrame:
        """Return each row's ``size``, ``copies``, ``taken`` words, and source size and target."""
        plan_df = self._with_copies(self._sizes, has_words=col("size") > 0)
        sampled_words = (col("size") * col("copies")).alias("taken")
        return plan_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents, one row per copy, with a 1-based ``copy`` column."""
        plan_df = self._with_copies(
            self._rows, has_words=null_to_empty("row.text").rlike(WORD_PATTERN)
        )
        copy_number = explode(sequence(lit(1), "copies")).alias("copy")
        exploded_df = plan_df.where(col("copies") > 0).select("row", copy_number)
        numbered_row = col("row").withField("copy", col("copy")).alias("row")
        return exploded_df.select(numbered_row).select("row.*")

    def _with_copies(self, df: DataFrame, has_words: Column) -> DataFrame:
        copies = floor("rate").cast("int") + zeroifnull("extra")
        with_extra_df = df.join(self._rounded_up, ["key", "ticket"], "left")
        plan_df = join_lookup(with_extra_df, self._quotas, ["key"])
        return plan_df.withColumn("copies", when(has_words, copies).otherwise(0))


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return to_json(array("source")).alias("key")


def _quotas(
    sizes_df: DataFrame, weights_df: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` word count and sampling ``rate``."""
    totals_df = sizes_df.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    max_weights_df = weights_df.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    clamped_weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources_df = write_and_reload(
        totals_df.join(max_weights_df, "key", "left").withColumn(
            "weight", clamped_weight
        )
    )

    cap = (max_copies * col("source_size")).cast("double")
    target = least(_solve_words_per_weight(sources_df, scale, cap) * col("weight"), cap)
    rate = zeroifnull(try_divide(target, "source_size"))
    return sources_df.select(
        "key", "n", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(sources_df: DataFrame, scale: float, cap: Column) -> float:
    """Solve for words per unit of weight by water-filling, subject to each source's cap."""
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * col("weight") >= cap
        remaining_words = scale * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_estimate = sources_df.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return words_per_weight
        words_per_weight = next_estimate


def _sample_extra_copies(
    sizes_df: DataFrame, quotas_df: DataFrame, fan_in: int
) -> DataFrame:
    """Select the document hashes (``ticket``) that get an ``extra`` copy.

    A candidate's ``mass`` is its size times its inclusion probability. Each tree level leaves one
    undecided candidate per node. A source's last one is selected if its probability is 0.5 or more.
    """
    candidates_df = sizes_df.groupBy("key", "ticket").agg(F.sum("size").alias("size"))
    mass = col("size") * (col("rate") - floor("rate"))
    undecided_df = (
        join_lookup(candidates_df, quotas_df, ["key"])
        .withColumn("mass", mass)
        .where(mass > 0)
    )
    max_source_docs = quotas_df.agg(F.max("n")).first()[0] or 0

    selected_dfs, subtree_size = [], 1
    while subtree_size < max_source_docs:
        subtree_size *= fan_in
        node_id = pmod(
            xxhash64("ticket", lit(subtree_size)), ceil(col("n") / subtree_size)
        )
        candidates = sort_array(collect_list(struct("ticket", "size", "mass")))
        nodes_df = undecided_df.groupBy("key", "n", node_id).agg(
            candidates.alias("entrants")
        )
        sampled_df = nodes_df.select(
            "key", "n", _pivotal_sample(col("entrants")).alias("result")
        )
        level_df = write_and_reload(sampled_df.hint("rebalance"))
        selected_dfs.append(
            level_df.select("key", explode("result.winners").alias("ticket"))
        )
        undecided_df = level_df.select("key", "n", "result.undecided.*")
    selected_dfs.append(
        undecided_df.where(2 * col("mass") >= col("size")).select("key", "ticket")
    )
    return union_by_name(selected_dfs).withColumn("extra", lit(1))


def _pivotal_sample(candidates: Column) -> Column:
    """Run sequential pivotal sampling, returning ``winners`` and one ``undecided`` candidate."""
    initial_state = struct(
        candidates[0].alias("undecided"), array().cast("array<long>").alias("winners")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer mass between two candidates until one has an inclusion probability of 0 or 1."""
    current = state["undecided"]
    selected = state["winners"]
    total_mass = current["mass"] + challenger["mass"]

    def compute_gain(receiver: Column) -> Column:
        return least(receiver["size"], total_mass) - receiver["mass"]

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        is_selected = total_mass >= receiver["size"]
        undecided = when(
            is_selected, donor.withField("mass", total_mass - receiver["size"])
        ).otherwise(receiver.withField("mass", total_mass))
        next_selected = when(
            is_selected, concat(selected, array(receiver["ticket"]))
        ).otherwise(selected)
        return struct(undecided.alias("undecided"), next_selected.alias("winners"))

    # Pick the receiver with odds inversely proportional to its gain, preserving expected masses.
    uniform_draw = (
        shiftrightunsigned(xxhash64(current["ticket"], challenger["ticket"]), 11)
        / 2**53
    )
    current_receives = uniform_draw * (
        compute_gain(current) + compute_gain(challenger)
    ) < compute_gain(challenger)
    return when(current_receives, transfer_mass(current, challenger)).otherwise(
        transfer_mass(challenger, current)
    )
