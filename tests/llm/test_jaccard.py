"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carrylens.llm import jaccard, segment_index
from carrylens.llm.components import connected_components
from carrylens.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from carrylens.llm.queries import jaccard_groups
from carrylens.llm.segments import Similarity
from carrylens.llm.tables import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    lower_ascii,
    generate_text,
    table,
    with_conflicting_columns,
    with_replaced_words,
    words,
)
from tests.rows import values


def shingles(text: str | None, width: int) -> set[str]:
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {" ".join(tokens[start : start + width]) for start in starts}


def reference_links(texts: list, width: int = 5, percent: int = 80) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    candidates = [
        (a, b, overlap, len(shingle_sets[a] | shingle_sets[b]))
        for a, b, overlap in overlaps
        if overlap
    ]
    return [pair for pair in candidates if 100 * pair[2] >= percent * pair[3]]


def reference_groups(texts: list) -> list[tuple]:
    component_ids = list(range(len(texts)))
    for a, b, *_ in reference_links(texts):
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingles(text, 5)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def tangle() -> list:
    """Return duplicates, similarity chains, templated texts and clusters of near-threshold texts.

    Text lengths fall on both sides of the size band boundaries.
    """
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", "ONE two", "one  two", "é", "É"]
    prefix_words = generate_words(rng, 200)
    texts += [
        " ".join(prefix_words[:length])
        for length in [*range(1, 45), 60, 74, 75, 145, 180, 181]
    ]
    for length in (30, 62, 140, 2500):
        base_words = generate_words(rng, length)
        edit_counts = [
            rng.randrange(length // 25 + 2) for _ in range(60 if length < 200 else 12)
        ]
        texts += [with_replaced_words(rng, base_words, count) for count in edit_counts]
    template = generate_text(rng, 60)
    chain_words = generate_words(rng, 400)
    texts += [
        f"{template} {generate_text(rng, rng.randrange(3, 20))}" for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, tangle):
    assert sorted(
        values(find_near_duplicate_groups(documents(spark, tangle)))
    ) == reference_groups(tangle)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55), (3, 100)])
def test_join_finds_all_similar_pairs_of_distinct_texts(
    spark, tangle, monkeypatch, width, percent
):
    monkeypatch.setattr(segment_index, "_TILE_LENGTH", 7)
    pairs, duplicates = similarity_join(
        documents(spark, tangle), Similarity(width, percent)
    )
    first_ids = {
        doc_id: tangle.index(text) for doc_id, text in enumerate(tangle) if words(text)
    }
    assert dict(values(duplicates)) == {
        doc_id: first_id for doc_id, first_id in first_ids.items() if first_id != doc_id
    }
    expected = [
        pair
        for pair in reference_links(tangle, width, percent)
        if {*pair[:2]} <= {*first_ids.values()}
    ]
    assert sorted(values(pairs.drop("jaccard"))) == expected


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = values(read_table(spark, sample_dir, "documents").orderBy("doc_id"), "text")
    assert sorted(values(jaccard_groups(spark, sample_dir))) == reference_groups(texts)


def test_large_groups_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    verify = jaccard._verify
    candidate_counts = []
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    base_words = generate_words(rng, 150)
    template = generate_text(rng, 104)
    texts = [generate_text(rng, 50)] * 1500 + [
        with_replaced_words(rng, base_words, 1) for _ in range(1500)
    ]
    texts += [f"{template} own{n} {generate_text(rng, 14)}" for n in range(1500)]
    groups = find_near_duplicate_groups(documents(spark, texts))
    assert set(values(groups, "component_id")) == {0, 1500, *range(3000, 4500)}
    assert sum(candidate_counts) < 4 * len(texts)


def test_long_texts_below_threshold_are_pruned_before_verification(spark, monkeypatch):
    rng = random.Random(6)
    verify = jaccard._verify
    candidate_counts = []
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    template = generate_text(rng, 5200)
    texts = [f"{template} {generate_text(rng, 720)}" for _ in range(60)]
    texts.append(f"{texts[0]} {generate_text(rng, 1300)}")
    pairs, _ = similarity_join(documents(spark, texts))
    assert sorted(values(pairs.drop("jaccard"))) == reference_links(texts) != []
    assert sum(candidate_counts) < len(texts)


def test_handles_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (generate_text(rng, 40) for _ in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (-2, text_a),
        (None, text_a),
        (None, None),
        (7, text_b),
    ]
    rows += [
        (7, text_b),
        (8, "a " + text_c),
        (8, "b " + generate_text(rng, 40)),
        (9, text_c),
        (10, None),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, [(*row, None, None) for row in rows])
    docs = with_conflicting_columns(docs, "row turn size component_id other_id")
    groups = dict(values(find_near_duplicate_groups(docs), "doc_id", "component_id"))
    assert groups == {-2: -2, 5: -2, 7: 7, 8: 8, 9: 8, 10: 10}
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(values(deduplicated_df, "doc_id"), key=str) == [
        -2,
        10,
        7,
        8,
        None,
        None,
    ]


def test_deduplication_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_lookups_match_exactly_the_segments_within_distance_one():
    rng = np.random.default_rng(4)
    similarity = Similarity()
    hashes = rng.integers(-(2**63), 2**63 - 1, 140)
    left, right = (
        similarity.segment(subset, 141) for subset in (hashes[:120], hashes[20:])
    )
    differing_segments = np.concatenate([left.segment_of[:20], right.segment_of[100:]])
    expected_distances = np.bincount(differing_segments, minlength=len(left.subsets))
    segments, distances, keys = left.lookups()
    is_match = np.isin(keys, right.postings())
    assert sorted(zip(segments[is_match], distances[is_match], strict=True)) == [
        (segment, distance)
        for segment, distance in enumerate(expected_distances)
        if distance <= 1
    ]


def test_hashed_shingles_are_independent_of_other_rows_in_batch():
    texts = ["a b c d e f", None, " A b ", "", "a b c d e f"]
    batch_hashes = Similarity().hashed_shingles(pa.array(["skipped", *texts]).slice(1))
    for text, actual in zip(texts, batch_hashes, strict=True):
        (expected,) = Similarity().hashed_shingles(pa.array([text], pa.string()))
        assert list(actual) == list(expected) and len(actual) == len(shingles(text, 5))


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *[(999, n) for n in range(200, 400)],
        (7, 7),
    ]
    roots = dict(
        values(
            connected_components(table(spark, "doc_id long, other_id long", edges * 2))
        )
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 400), 999], 200
    )
