"""Test leak detection on injected synthetic benchmark items, and alignment against a reference."""

import random

import numpy as np

from carrylens.llm.alignment import align
from carrylens.llm.decontamination import drop_leaks, find_leaks
from carrylens.llm.queries import benchmark_leaks
from carrylens.llm.tables import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
    with_replaced_words,
)
from tests.rows import values

ITEMS_SCHEMA = "item_id long, text string"


def reference_alignment_score(first, second) -> int:
    scores = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            candidates = (
                scores[i, j] + (2 if a == b else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
            scores[i + 1, j + 1] = max(0, *candidates)
    return scores.max()


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, passage = (rng.integers(0, 4, rng.integers(0, size)) for size in (15, 30))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_finds_edited_copies_with_full_alignment_score(spark):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randint(20, 50)) for _ in range(30)]
    texts = []
    for item in items:
        edited = with_replaced_words(rng, item, len(item) // 6).split()
        del edited[rng.randrange(len(edited))]
        edited.insert(rng.randrange(len(edited)), "indeed")
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randrange(200)),
                    *edited,
                    generate_text(rng, 40),
                ]
            )
        )
    texts += [
        f"{generate_text(rng, 50)} {' '.join(item[:6])} {generate_text(rng, 50)}"
        for item in items
    ]
    benchmark = table(
        spark, ITEMS_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks = values(
        find_leaks(documents(spark, texts), benchmark), "doc_id", "item_id", "score"
    )
    assert sorted(leaks) == [
        (n, n, reference_alignment_score(i, texts[n].split()))
        for n, i in enumerate(items)
    ]


def test_finds_heavily_duplicated_leaks_and_ignores_boilerplate(spark):
    rng = random.Random(3)
    item = generate_words(rng, 40)
    boilerplate = "which of the following best describes"
    items = [(0, " ".join(item))] + [
        (n, f"{boilerplate} {generate_text(rng, 20)}") for n in range(1, 50)
    ]
    texts = [
        f"{generate_text(rng, 9)} {with_replaced_words(rng, item, 3)}"
        for _ in range(1000)
    ]
    texts += [
        f"{generate_text(rng, 9)} {boilerplate} {generate_text(rng, 30)}"
        for _ in range(1000)
    ]
    leaks = values(
        find_leaks(documents(spark, texts), table(spark, ITEMS_SCHEMA, items)),
        "doc_id",
        "item_id",
    )
    assert sorted(leaks) == [(n, 0) for n in range(1000)]


def test_finds_partial_item_in_thousands_of_edited_copies(spark):
    rng = random.Random(5)
    # The item and the edits to its copies are synthetic test data.
    item = [f"word{n}" for n in range(59)]
    copies = [with_replaced_words(rng, item[17:42], n % 6) for n in range(3000)]
    docs = documents(
        spark,
        [f"{generate_text(rng, 5)} {copy} {generate_text(rng, 5)}" for copy in copies],
    )
    leaks = find_leaks(docs, table(spark, ITEMS_SCHEMA, [(0, " ".join(item))]))
    assert dict(values(leaks, "doc_id", "score")) == {
        n: reference_alignment_score(item[17:42], copy.split())
        for n, copy in enumerate(copies)
    }


def test_finds_minimum_length_passage_shared_by_many_items(spark):
    rng = random.Random(6)
    passages = [generate_text(rng, 13), generate_text(rng, 9)]
    items = [
        f"{generate_text(rng, 20)} {passages[0]} {generate_text(rng, 20)}"
        for _ in range(20)
    ]
    items += [f"{generate_text(rng, 9)} {passages[1]}" for _ in range(20)]
    leaks = find_leaks(
        documents(spark, passages), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert sorted(values(leaks, "doc_id", "item_id")) == [
        (n // 20, n) for n in range(40)
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    item = "Où est la très vieille bibliothèque de la ville, et quand ouvre-t-elle?"
    reformatted = (
        "“OÙ est la TRÈS vieille\nbibliothèque — de la ville et quand ouvre t elle”"
    )
    items = [
        (1, item),
        (1, item),
        (None, "just four short words"),
        (2, "one"),
        (3, None),
        (4, ""),
    ]
    benchmark = with_conflicting_columns(
        table(spark, ITEMS_SCHEMA, items), "doc_id runs item"
    )
    rows = [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, reformatted),
        (None, "clean"),
    ]
    rows += [(7, f"{generate_text(rng, 100_000)} {item} {item}")] * 2 + [(7, "clean")]
    rows += [(8, "Just four short words."), (9, "just four short")]
    docs = table(spark, DOCUMENTS_SCHEMA, [(*row, None, None) for row in rows])
    docs = with_conflicting_columns(docs, "row item_id score passage")
    assert set(values(find_leaks(docs, benchmark))) == {
        (None, 1, 28, 1.0, 0, 14),
        (7, 1, 28, 1.0, 100_000, 100_014),
        (8, None, 8, 1.0, 0, 4),
    }
    clean_docs = drop_leaks(docs, benchmark)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(rows) - 4
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_finds_verbatim_copies_in_sample_with_few_extra_matches(spark, sample_dir):
    docs, items = (
        [
            (key, " ".join(text.split()))
            for key, text, *_ in values(read_table(spark, sample_dir, name))
        ]
        for name in ("documents", "benchmark")
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, passage in items
        if passage in text
    }
    leaks = benchmark_leaks(spark, sample_dir)
    assert verbatim and verbatim <= set(
        values(leaks.where("similarity = 1"), "doc_id", "item_id")
    )
    assert leaks.count() <= 1.2 * len(verbatim)
