"""Inverted index for the Jaccard join, over segment subsets and their one-deletion neighbourhoods.

A *member* is a document with its ``text``, its shingle set ``size``, its current connected
``component``, and its ``reach``, the maximum size of a set that it can match.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from carrylens.llm.batches import map_chunks, iter_rows
from carrylens.llm.segments import PARITY_WORDS, Similarity, parity_bitmap
from carrylens.llm.tables import write_and_reload

_TILE_LENGTH = 1024
_ELEMENTS_PER_WIDE_WORD = 8
_MEMBER_COLUMNS = ("doc_id", "component", "size", "reach")
_MEMBER_SCHEMA = "doc_id long, component long, size long, reach long"


def find_candidate_pairs(
    members_df: DataFrame, similarity: Similarity, scratch_dir: str
) -> DataFrame:
    """Return candidate pairs (``doc_id`` < ``other_id``) covering all cross-component matches."""
    postings_df = _build_postings(members_df, similarity)
    posting_stats_df = write_and_reload(
        _summarize_posting_lists(postings_df), scratch_dir
    )
    probes_df = write_and_reload(
        _allocate_probes(members_df, posting_stats_df, similarity), scratch_dir
    )
    pairs_df = write_and_reload(
        _probe_index(
            probes_df, postings_df, _build_bitmaps(members_df, similarity), similarity
        ),
        scratch_dir,
    )
    return _filter_by_wide_bitmaps(pairs_df, members_df, similarity)


def _build_postings(members_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each member by the ``key`` of every segment subset and one-deletion subset."""

    def index_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = similarity.hashed_shingles(batch["text"])
        for member, elements in zip(
            iter_rows(batch, *_MEMBER_COLUMNS), shingle_sets, strict=True
        ):
            for band in similarity.bands(len(elements)):
                yield *member, similarity.segment(elements, band).postings()

    indexed_df = map_chunks(
        members_df, f"{_MEMBER_SCHEMA}, keys array<long>", index_batch
    )
    return indexed_df.select(*_MEMBER_COLUMNS, explode("keys").alias("key"))


def _summarize_posting_lists(postings_df: DataFrame) -> DataFrame:
    """Find each key's most frequent component (``major``) and count postings in and outside it."""
    component_counts_df = postings_df.groupBy("key", "component").count()
    return component_counts_df.groupBy("key").agg(
        max_by("component", "count").alias("major"),
        F.max("count").alias("n_major"),
        (F.sum("count") - F.max("count")).alias("n_minor"),
    )


def _allocate_probes(
    members_df: DataFrame, posting_stats_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Choose the posting lists that each member probes for matches of equal or greater size.

    Any set missed by a distance-0 probe differs by at least one element in that segment, and by at
    least two if also missed at distance 1. Each member takes the cheapest probes until this lower
    bound exceeds the maximum distance of a match. Posting lists with no other component have zero
    cost and are skipped.
    """

    def generate_lookups(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = similarity.hashed_shingles(batch["text"])
        for member, elements in zip(
            iter_rows(batch, *_MEMBER_COLUMNS), shingle_sets, strict=True
        ):
            size, max_match_size = member[2:]
            segmented = similarity.segment(elements, similarity.band(size))
            yield *member, similarity.max_distance(
                size, max_match_size
            ) + 1, *segmented.lookups()

    array_fields = "segment array<long>, distance array<long>, key array<long>"
    probe_members_df = members_df.where(col("reach") >= col("size"))
    lookups_df = map_chunks(
        probe_members_df,
        f"{_MEMBER_SCHEMA}, steps long, {array_fields}",
        generate_lookups,
    ).select(
        *_MEMBER_COLUMNS, "steps", inline(arrays_zip("segment", "distance", "key"))
    )
    cost = col("n_minor") + when(_is_major_component(), 0).otherwise(col("n_major"))
    segment_window = Window.partitionBy("doc_id", "segment").orderBy("distance")
    cost_window = Window.partitionBy("doc_id").orderBy("price", "distance", "segment")
    return (
        lookups_df.join(posting_stats_df, "key", "left")
        .repartition("doc_id")
        .groupBy(*_MEMBER_COLUMNS, "steps", "segment", "distance")
        .agg(
            zeroifnull(F.sum(cost)).alias("cost"),
            collect_list(when(cost > 0, struct(*posting_stats_df.columns))).alias(
                "lists"
            ),
        )
        .withColumn("price", F.max("cost").over(segment_window))
        .withColumn("turn", row_number().over(cost_window))
        .where(col("turn") <= col("steps"))
        .select(*_MEMBER_COLUMNS, inline("lists"))
    )


def _is_major_component() -> Column:
    return col("component") == col("major")


def _build_bitmaps(members_df: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_bitmaps(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = similarity.hashed_shingles(batch["text"])
        return zip(
            batch["doc_id"].to_pylist(), map(parity_bitmap, shingle_sets), strict=True
        )

    return map_chunks(
        members_df.select("doc_id", "text"),
        "doc_id long, bitmap array<long>",
        compute_bitmaps,
    )


def _probe_index(
    probes_df: DataFrame,
    postings_df: DataFrame,
    bitmaps_df: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return cross-component pairs that share a posting list and pass the bitmap filter.

    Each posting list is split into tiles, with the major component's tiles last. Probes from that
    component skip those tiles, so it is never joined with itself. The bitmap filter runs inside the
    join, so the pairs it rejects are never materialized.
    """
    minor_tiles, major_tiles = (
        ceil(col(name) / _TILE_LENGTH) for name in ("n_minor", "n_major")
    )
    tiles_to_probe = minor_tiles + when(_is_major_component(), 0).otherwise(major_tiles)
    tiled_probes_df = probes_df.join(bitmaps_df, "doc_id").select(
        *_MEMBER_COLUMNS,
        "bitmap",
        "key",
        explode(sequence(lit(0), tiles_to_probe - 1)).alias("tile"),
    )

    doc_hash = xxhash64("doc_id")
    tile = when(
        _is_major_component(), minor_tiles + pmod(doc_hash, major_tiles)
    ).otherwise(pmod(doc_hash, minor_tiles))
    probed_df = postings_df.join(
        probes_df.drop(*_MEMBER_COLUMNS).distinct(), "key"
    ).join(bitmaps_df, "doc_id")
    tiled_postings_df = probed_df.select(
        struct(*_MEMBER_COLUMNS, "bitmap").alias("other"), "key", tile.alias("tile")
    )

    size = col("size")
    other = col("other")
    id_columns = ("doc_id", "other.doc_id")
    hamming_distance = sum(
        bit_count(get("bitmap", i).bitwiseXOR(get(other["bitmap"], i)))
        for i in range(PARITY_WORDS)
    )
    return (
        tiled_probes_df.join(tiled_postings_df, ["key", "tile"])
        .where(col("component") != other["component"])
        .where(other["size"].between(size, col("reach")) & (size <= other["reach"]))
        .where((size < other["size"]) | (col("doc_id") < other["doc_id"]))
        .where(_may_be_similar(hamming_distance, size + other["size"], similarity))
        .select(
            least(*id_columns).alias("doc_id"), greatest(*id_columns).alias("other_id")
        )
        .distinct()
    )


def _filter_by_wide_bitmaps(
    pairs_df: DataFrame, members_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter candidate pairs using bitmaps sized for the smaller set's band.

    The bitmap shuffled with every posting must be small, so it cannot distinguish long texts. A
    wide bitmap is shuffled once per pair and avoids shuffling and parsing rejected pairs' texts.
    """

    def compute_wide_bitmaps(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = similarity.hashed_shingles(batch["text"])
        for doc_id, elements in zip(
            batch["doc_id"].to_pylist(), shingle_sets, strict=True
        ):
            bitmaps = {
                band: parity_bitmap(elements, band // _ELEMENTS_PER_WIDE_WORD + 1)
                for band in similarity.bands(len(elements))
            }
            yield doc_id, (len(elements), max(bitmaps), list(bitmaps.items()))

    schema = "doc_id long, own struct<size: long, band: long, bitmaps: map<long, array<long>>>"
    bitmaps_df = map_chunks(
        members_df.select("doc_id", "text"), schema, compute_wide_bitmaps
    )
    left, right = col("own"), col("other")
    band = least(left["band"], right["band"])
    xor_words = zip_with(
        left["bitmaps"][band], right["bitmaps"][band], lambda a, b: a.bitwiseXOR(b)
    )
    hamming_distance = aggregate(
        xor_words, lit(0).cast("long"), lambda acc, word: acc + bit_count(word)
    )
    return (
        pairs_df.join(bitmaps_df, "doc_id")
        .join(bitmaps_df.toDF("other_id", "other"), "other_id")
        .where(
            _may_be_similar(hamming_distance, left["size"] + right["size"], similarity)
        )
        .select("doc_id", "other_id")
    )


def _may_be_similar(
    hamming_distance: Column, total_size: Column, similarity: Similarity
) -> Column:
    return hamming_distance * (100 + similarity.percent) <= total_size * (
        100 - similarity.percent
    )
