from __future__ import annotations

import math
from collections import defaultdict

import pytest

from riskloom.llm import queries
from riskloom.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    shingles,
    cluster_by_similarity,
    positions_to_spans,
    word_ngrams,
    words_of,
)
from tests.support import assert_same_rows, tuples


def brute_force_repeated_passages(rows, min_words=50):
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    paragraphs = []
    min_rank = defaultdict(lambda: math.inf)
    for row_idx, (_, text) in enumerate(rows):
        start = 0
        for words in map(words_of, (text or "").split("\n")):
            if len(words) >= min_words:
                paragraphs.append(
                    (row_idx, range(start, start + len(words)), shingles(words, 5))
                )
            start += len(words)
        for ngram_hash in map(hash, word_ngrams(words_of(text), min_words)):
            min_rank[ngram_hash] = min(min_rank[ngram_hash], ranks[row_idx])
    clusters = cluster_by_similarity([shingle_set for _, _, shingle_set in paragraphs])
    for i, (row_idx, _, _) in enumerate(paragraphs):
        min_rank["group", clusters[i]] = min(
            min_rank["group", clusters[i]], ranks[row_idx]
        )

    for row_idx, (doc_id, text) in enumerate(rows):
        words = words_of(text)
        duplicate_paragraphs = [
            span
            for i, (source_idx, span, _) in enumerate(paragraphs)
            if source_idx == row_idx and min_rank["group", clusters[i]] < ranks[row_idx]
        ]
        removed = {position for span in duplicate_paragraphs for position in span}
        for start, ngram_hash in enumerate(map(hash, word_ngrams(words, min_words))):
            if min_rank[ngram_hash] < ranks[row_idx]:
                removed.update(range(start, start + min_words))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(removed), len(duplicate_paragraphs), positions_to_spans(
            removed
        ), remaining_words


def collect_tokenized_rows(df):
    return [(*row[:-1], words_of(row[-1])) for row in tuples(df)]


@pytest.mark.usefixtures("as_if_huge_corpus")
def test_removed_passages_match_brute_force(spark):
    paragraph = random_text("paragraph", 90)
    passage = random_text("pasted", 50)
    short_passage = random_text("short", 49)
    texts = [
        f"{random_text(n, 60)}\n{replace_random_words(paragraph, n, n % 4)}\n{random_text(~n, 7)}"
        for n in range(20)
    ]
    texts += [
        f"{random_text(n, 80)} start{n} {passage} end{n} {random_text(-n, 70)}"
        for n in range(30, 45)
    ]
    texts += [f"a{n} {short_passage} b{n}" for n in range(3)]
    texts += [
        passage.upper().replace(" ", "\n"),
        "\n".join([random_text("own", 70)] * 2),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, paragraph), (5, texts[5])]
    result_df = find_repeated_passages(documents(spark, rows))
    assert_same_rows(
        collect_tokenized_rows(result_df), brute_force_repeated_passages(rows)
    )


def test_sample_corpus_repeated_passages_match_brute_force(spark, tiny_data):
    rows = tuples(
        queries.read_table(spark, tiny_data, "documents").select("doc_id", "text")
    )
    actual = collect_tokenized_rows(queries.repeated_passages(spark, tiny_data))
    assert_same_rows(actual, brute_force_repeated_passages(rows))
    assert any(row[1] for row in actual)


def test_removal_trims_whitespace_and_preserves_unaffected_documents(spark):
    passage = random_text("passage", 60)
    unique_text = random_text("own", 30)
    rows = [
        (1, f"  Früh \r\n{passage}\n", -1),
        (2, f"Über uns:\n{passage}\nEnde gut", 0),
        (3, f"Mitten é {passage}  {unique_text}", 0),
        (4, passage, 0),
        (5, None, None),
    ]
    input_df = documents(spark, rows, "n_chars BIGINT")
    deduped_df = remove_repeated_passages(input_df, length_column="n_chars")
    assert deduped_df.dtypes == input_df.dtypes
    cleaned_texts = {2: "Über uns:\nEnde gut", 3: f"Mitten é {unique_text}"}
    expected = [
        rows[0],
        *((doc_id, text, len(text)) for doc_id, text in cleaned_texts.items()),
        rows[4],
    ]
    assert_same_rows(
        tuples(deduped_df), [(*row, *CLASHING_COLUMNS) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert tuples(find_repeated_passages(documents(spark, []))) == []
