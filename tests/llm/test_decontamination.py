from __future__ import annotations

import random

import numpy as np
import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.decontamination import find_contamination, remove_contamination
from riskloom.llm.fm_index import NO_SYMBOL, FMIndex, build_suffix_array
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    random_text,
    shingles,
    positions_to_spans,
    word_ngrams,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    table,
    tuples,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return table(spark, items, "item_id BIGINT, text STRING")


def brute_force_contamination(rows, items):
    item_ngrams = [
        (item_id, shingles(words_of(text, pattern=WORD_PATTERN), 10))
        for item_id, text in items
    ]
    ngram_sizes = {len(ngram) for _, ngrams in item_ngrams for ngram in ngrams}
    benchmark_ngrams = set().union(*(ngrams for _, ngrams in item_ngrams))
    for doc_id, text in rows:
        words, matched_positions, matched_ngrams = (
            words_of(text, pattern=WORD_PATTERN),
            set(),
            set(),
        )
        for size in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in benchmark_ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_ngrams.add(ngram)
        item_ids = {
            str(item_id)
            for item_id, ngrams in item_ngrams
            if ngrams & matched_ngrams and item_id is not None
        }
        yield doc_id, len(words), len(matched_positions), positions_to_spans(
            matched_positions
        ), sorted(item_ids)


@pytest.mark.parametrize(
    ("size", "kinds"), [(0, 1), (63, 1), (500, 1), (700, 2), (2000, 40)]
)
def test_fm_index_matches_brute_force(size, kinds):
    rng = random.Random(size)
    text = [*rng.choices(range(kinds), k=size), kinds]
    expected_suffix_array = sorted(range(size + 1), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text), kinds).tolist() == expected_suffix_array
    phrases = [rng.choices(range(kinds), k=rng.randint(1, 4)) for _ in range(60)] + [
        [kinds + 1]
    ]
    padded = np.array([phrase + [NO_SYMBOL] * (4 - len(phrase)) for phrase in phrases])
    assert sorted(zip(*FMIndex(np.array(text), kinds + 1).occurrences(padded))) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(size)
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    first = random_text("first item", 25).split()
    second = random_text("second item", 14).split()
    items = [
        (9, " ".join(first)),
        (10, " ".join(first[5:] + second)),
        (2, "Two, words!"),
    ]
    items += [(3, None), (4, " ... "), (None, "la la la"), (5, "École"), items[0]]
    rows = [
        (0, "-".join(first).upper()),
        (1, " ".join(["x", *first[:9], "x", *first[8:18], "two\nwords", "x", *second])),
        (2, " ".join(first[:5])),
        (3, " ".join(first[5:10])),
        (4, "école, École; ÉCOLE"),
        *make_edge_case_rows(),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 10, block_bytes
    )
    assert_same_rows(tuples(result_df), brute_force_contamination(rows, items))


def test_sample_corpus_search_does_not_shuffle(spark, small_data):
    result_df = queries.benchmark_contamination(spark, small_data)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, small_data)
    assert (
        "Exchange" not in physical_plan(result_df)
        and not result_df.where("contaminated").isEmpty()
    )
    assert physical_plan(result_df).count("search_shard") <= 1


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    benchmark_text = random_text("item", 12)
    rows = [(1, f"Vorher é\n{benchmark_text} nachher", 0), (2, f"{benchmark_text}.", 0)]
    rows += [(3, " clean\n", -1), (4, None, None)]
    input_df = documents(spark, rows, "n_chars BIGINT")
    cleaned_df = remove_contamination(
        input_df, benchmark(spark, [(0, benchmark_text)]), length_column="n_chars"
    )
    assert physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    expected = [(1, "Vorher é\nnachher", 16), *rows[2:]]
    assert_same_rows(
        tuples(cleaned_df), [(*row, *CLASHING_COLUMNS) for row in expected]
    )


@pytest.mark.parametrize("block_bytes", [10**6, 40])
def test_drops_documents_where_span_removal_creates_new_match(spark, block_bytes):
    first = random_text("first item", 10)
    second = random_text("second item", 10)

    def nest_text(outer, inner):
        return " ".join(
            ["before", *outer.split()[:5], inner, *outer.split()[5:], "after"]
        )

    # Synthetic contamination, with one benchmark item inserted into the middle of the other.
    rows = [(1, nest_text(first, second)), (2, nest_text(second, first))]
    rows += [
        (3, nest_text(first, "clean")),
        (4, f"before {first} between {second} after"),
        (5, None),
    ]
    items = benchmark(spark, [(0, first), (1, second)])
    cleaned_df = remove_contamination(
        documents(spark, rows), items, block_bytes=block_bytes
    )
    expected = [rows[2], (4, "before between after"), rows[4]]
    assert_same_rows(
        tuples(cleaned_df), [(*row, *CLASHING_COLUMNS) for row in expected]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    rows = [(1, "two words")]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, []))
    assert tuples(result_df) == [(1, 2, 0, [], [])]
    assert (
        tuples(find_contamination(documents(spark, []), benchmark(spark, rows))) == []
    )
