"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on it.

Candidates come from the pigeonhole signatures in ``segments``, and every match is verified on the
actual words. Filtering runs in stages, so the expensive index is built for only a few documents:

1. Count the segments of all documents. A document with enough unique segments can assign its whole
   allocation to them at zero cost, so it has no match.
2. Compare each remaining document with the most representative document containing each of a few
   of its segments. This connects a duplicate group of any size with a few edges per member.
3. Prune documents that share too few shingles with other groups.
4. Index the rest by segment subsets and one-deletion neighbourhoods. Each document assigns its
   allocation to the shortest posting lists and is compared with their members from other groups.

Step 2 is only an optimization: whatever it finds, steps 1, 3 and 4 miss no edge between groups.

Long posting lists are split into tiles. Adaptive query execution handles skewed keys in plain
lookups, but not in a join with an aggregate on the same key; those joins are salted, or the
aggregate is materialized first.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    map_from_entries,
    sha2,
    struct,
    when,
)

from carrylens.llm.batches import map_chunks, iter_rows
from carrylens.llm.components import connected_components
from carrylens.llm.joins import join_salted
from carrylens.llm.segment_index import find_candidate_pairs
from carrylens.llm.segments import Similarity
from carrylens.llm.tables import write_and_reload, pack_row
from carrylens.sources.folder import scratch_dir

NEAR_DUPLICATE = Similarity(width=5, percent=80)

_SEED_SEGMENTS = 8
_PAIR_KEY = ("doc_id", "other_id")


class SimilarityJoin(NamedTuple):
    """All similar pairs of distinct texts, with each text identified by its smallest ``doc_id``.

    ``pairs`` has ``doc_id`` < ``other_id``, along with ``n_common``, ``n_union`` and ``jaccard``.
    ``copies`` maps each exact duplicate to its ``original_id``.
    """

    pairs: DataFrame
    copies: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its component.

    The similarity threshold is inclusive. A text without words matches nothing. Rows that share an
    id are treated as one document, using the text that sorts first. Rows with a null id are
    excluded.
    """
    with scratch_dir(docs.sparkSession, "jaccard") as scratch:
        doc_stats = _prefilter_documents(docs, similarity, scratch)
        candidate_docs = doc_stats.where(col("text").isNotNull())
        seed_edges = _verify(
            _pair_with_seed_leaders(candidate_docs, similarity),
            candidate_docs,
            similarity,
        )
        roots = connected_components(seed_edges, scratch)
        cross_edges = _find_cross_group_links(
            candidate_docs, roots, similarity, scratch
        )
        if not cross_edges.isEmpty():
            roots = connected_components(
                roots.union(cross_edges.select(*_PAIR_KEY)), scratch
            )
        groups = doc_stats.join(roots, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("other_id", "doc_id").alias("component_id"),
        )
        return write_and_reload(groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all null-id rows."""
    groups = find_near_duplicate_groups(docs, similarity)
    roots = groups.where(col("doc_id") == col("component_id"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    root_rows = docs.select("doc_id", pack_row()).join(roots, "doc_id", "left_semi")
    deduplicated = (
        root_rows.withColumn("turn", row_number).where(col("turn") == 1).select("row.*")
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


def similarity_join(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> SimilarityJoin:
    """Return every similar pair of distinct texts.

    Null ids, duplicate ids and empty texts are handled as in ``find_near_duplicate_groups``. Output
    size is quadratic in the size of a near-duplicate group, so prefer that function when only the
    groups are needed.
    """
    with scratch_dir(docs.sparkSession, "jaccard") as scratch:
        candidate_docs = _prefilter_documents(docs, similarity, scratch).where(
            col("text").isNotNull()
        )
        digests = candidate_docs.select("doc_id", sha2("text", 256).alias("digest"))
        originals = digests.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
        exact_matches = join_salted(
            digests, originals, "digest", "inner", by="doc_id"
        ).select(*_PAIR_KEY)
        duplicates = write_and_reload(
            exact_matches.where(col("doc_id") != col("other_id"))
        )
        edges = _find_cross_group_links(candidate_docs, duplicates, similarity, scratch)
        pairs = write_and_reload(
            edges.withColumn("jaccard", col("n_common") / col("n_union"))
        )
    return SimilarityJoin(
        pairs, duplicates.withColumnRenamed("other_id", "original_id")
    )


def _prefilter_documents(
    docs: DataFrame, similarity: Similarity, scratch: str
) -> DataFrame:
    """Return every document's ``size``, keeping ``text`` only for those that may have a match.

    These candidates also get ``seeds``, the signatures of their full shingle set and its first
    segments, and ``oddness``, the number of segments unique to the document.
    """

    def prefilter_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = similarity.hashed_shingles(batch["text"])
        rows = iter_rows(batch, "doc_id", "private", "text")
        for (doc_id, counts, text), shingles in zip(rows, shingle_sets, strict=True):
            size, unique_by_band = len(shingles), dict(counts or ())
            bands = similarity.bands(size)
            if all(
                unique_by_band.get(band, 0) > similarity.max_distance_in(band, size)
                for band in bands
            ):
                yield doc_id, size, None, None, None
                continue
            seeds = [
                similarity.segment(shingles, b).occupied()[:_SEED_SEGMENTS]
                for b in bands
            ]
            set_signature = shingles.sum(keepdims=True)
            yield doc_id, size, text, np.concatenate(
                [set_signature, *seeds]
            ), unique_by_band.get(bands[-1], 0)

    texts = docs.where(col("doc_id").isNotNull()).select("doc_id", "text")
    unique_counts = write_and_reload(_count_unique_segments(texts, similarity), scratch)
    deduplicated = texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), count("*").alias("rows")
    )
    # Counts for a duplicated id combine several texts, so they can't be used for pruning.
    with_counts = deduplicated.join(unique_counts, "doc_id", "left").select(
        "doc_id", "text", when(col("rows") == 1, col("private")).alias("private")
    )
    schema = "doc_id long, size long, text string, seeds array<long>, oddness long"
    return write_and_reload(map_chunks(with_counts, schema, prefilter_batch), scratch)


def _count_unique_segments(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count the segment subsets unique to each document, as a map from band to count."""

    def extract_subsets(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = similarity.hashed_shingles(batch["text"])
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), shingle_sets, strict=True
        ):
            for band in similarity.bands(len(shingles)):
                yield doc_id, band, similarity.segment(shingles, band).occupied()

    return (
        map_chunks(
            texts, "doc_id long, band long, subsets array<long>", extract_subsets
        )
        .select("doc_id", "band", explode("subsets").alias("subset"))
        .groupBy("band", "subset")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where(col("holders") == 1)
        .groupBy("doc_id", "band")
        .count()
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list(struct("band", "count"))).alias("private"))
    )


def _pair_with_seed_leaders(
    candidate_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair the documents sharing each seed with the one that has the fewest unique segments."""
    doc_seeds = candidate_docs.select(
        "doc_id", "size", "oddness", explode("seeds").alias("seed")
    )
    leaders = doc_seeds.groupBy("seed").agg(
        F.min(struct("oddness", "doc_id", "size")).alias("leader")
    )
    size_cols = ("size", "leader.size")
    return (
        join_salted(doc_seeds, leaders, "seed", "inner", by="doc_id")
        .where(col("doc_id") != col("leader.doc_id"))
        .where(100 * least(*size_cols) >= similarity.percent * greatest(*size_cols))
        .select("doc_id", col("leader.doc_id").alias("other_id"))
        .distinct()
    )


def _verify(pairs: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return pairs whose exact similarity meets the threshold, with intersection and union sizes."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for doc_id, other_id, text, other_text in iter_rows(
            batch, *_PAIR_KEY, "text", "other_text"
        ):
            shingles = get_shingles(text)
            other_shingles = get_shingles(other_text)
            n_common = len(shingles & other_shingles)
            n_union = len(shingles) + len(other_shingles) - n_common
            if 100 * n_common >= similarity.percent * n_union:
                yield doc_id, other_id, n_common, n_union

    texts = docs.select("doc_id", "text")
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return map_chunks(
        text_pairs,
        "doc_id long, other_id long, n_common long, n_union long",
        verify_batch,
    )


def _find_cross_group_links(
    candidate_docs: DataFrame, roots: DataFrame, similarity: Similarity, scratch: str
) -> DataFrame:
    """Return all edges between different components, after collapsing exact duplicates."""
    grouped = candidate_docs.join(roots, "doc_id", "left").groupBy(
        coalesce("other_id", "doc_id").alias("component"), "size", "text"
    )
    deduplicated = write_and_reload(
        grouped.agg(F.min("doc_id").alias("doc_id")), scratch
    )
    members = write_and_reload(
        _with_max_partner_size(deduplicated, similarity, scratch), scratch
    )
    candidate_pairs = find_candidate_pairs(members, similarity, scratch)
    return write_and_reload(_verify(candidate_pairs, members, similarity), scratch)


def _with_max_partner_size(
    members: DataFrame, similarity: Similarity, scratch: str
) -> DataFrame:
    """Keep members that could match another group, adding the maximum partner size as ``reach``.

    The intersection with such a partner contains only shingles that occur in multiple groups.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = similarity.hashed_shingles(batch["text"])
        for ids, shingles in zip(
            iter_rows(batch, "doc_id", "component"), shingle_sets, strict=True
        ):
            yield *ids, shingles

    shingle_sets = map_chunks(
        members, "doc_id long, component long, shingles array<long>", extract_shingles
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    shared_shingles = write_and_reload(
        shingle_flags.where("shared").select("shingle"), scratch
    )
    shared_counts = (
        doc_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .count()
    )
    max_partner_size = expr(
        f"count * {100 + similarity.percent} div {similarity.percent} - size"
    )
    with_bounds = members.join(shared_counts, "doc_id").withColumn(
        "reach", max_partner_size
    )
    return with_bounds.where(
        100 * max_partner_size >= similarity.percent * col("size")
    ).drop("count")
