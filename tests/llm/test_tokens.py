"""Tests for tokenization, token counting and packing, checked against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from riskloom.llm import queries, tokenization
from riskloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_sequence_positions,
    plan_patterns,
)
from riskloom.llm.token_counts import CACHE_SCHEMA, count_tokens
from riskloom.llm.tokenization import Tokenizer
from riskloom.sources.folders import StoredTable
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    random_text,
    records,
)
from tests.support import assert_same_rows, table, tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def load_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def assert_contiguous_packing(pieces, capacity):
    sequences = group_rows(pieces, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == offsets and end <= capacity
    return sequences


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 4000)
    rng = random.Random(2)
    fragments = [*"aZ'sΣς.1 \n\t\x0b\x01\x1c\x85 ́가İ", "<|endoftext|>", "'re"]
    fragments += ["<|ENDOFTEXT|>", "'LL", ",", "J\u030c", "I\u0307"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    encode = Tokenizer.load(name).encoder()
    reference_encode = load_reference_tokenizer(name)
    for batch in (texts, [random_text(0, 3000)], [""], texts[::-1]):
        ids, offsets = encode([text.encode() for text in batch])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(reference_encode, batch))


@pytest.mark.usefixtures("as_if_huge_corpus")
def test_only_distinct_cache_misses_are_encoded_and_cached(spark, tmp_path):
    cache = StoredTable(spark, str(tmp_path), CACHE_SCHEMA)

    def assert_token_counts(rows, name, cached):
        counts = count_tokens(
            documents(spark, rows), Tokenizer.load(name), str(tmp_path)
        )
        encode = load_reference_tokenizer(name)
        expected = [
            (n, len((t or "").encode()), len(encode(t)), t in cached) for n, t in rows
        ]
        assert_same_rows(tuples(counts), expected)

    rows = make_edge_case_rows() + [(doc_id, "a copy") for doc_id in range(40)]
    distinct_count = len({text or "" for _, text in rows})
    assert_token_counts(rows, PIECES, cached=())
    assert cache.read().count() == distinct_count
    assert_token_counts(
        [(1, "a copy"), (2, "A copy"), (3, None)], PIECES, cached=("a copy", None)
    )
    assert_token_counts([(1, "a copy")], BYTES, cached=())
    assert_token_counts([(1, "A copy")], PIECES, cached=("A copy",))
    assert_token_counts([], PIECES, cached=())
    assert (cache.read().count(), len(cache.writes())) == (distinct_count + 2, 3)


def test_sample_corpus_token_counts_match_reference(
    spark, small_data, sample_documents
):
    encode = load_reference_tokenizer(PIECES)
    token_counts = {
        doc_id: len(encode(row["text"])) for doc_id, row in sample_documents.items()
    }
    expected = [
        (
            doc_id,
            len(row["text"].encode()),
            token_counts[doc_id],
            token_counts[doc_id] > 4096,
            False,
        )
        for doc_id, row in sample_documents.items()
    ]
    assert_same_rows(tuples(queries.token_counts(spark, small_data)), expected)


def test_packing_plan_matches_known_result():
    plan = plan_patterns({7: 2, 6: 1, 3: 2, 2: 7}, capacity=10)
    assert sorted((pattern.runs, pattern.sequences) for pattern in plan) == [
        (((2, 1),), 1),
        (((2, 5),), 1),
        (((6, 1), (3, 1)), 1),
        (((7, 1), (2, 1)), 1),
        (((7, 1), (3, 1)), 1),
    ]


def test_packing_plan_for_billions_of_pieces_is_compact_and_assigns_each_once():
    rng = random.Random(3)
    histogram = {
        length: rng.randrange(1, 10**10 // length) for length in range(1, 4097)
    }
    plan = plan_patterns(histogram, 4096)
    assigned = Counter()
    for pattern in plan:
        assert (
            pattern.tokens
            == sum(length * count for length, count in pattern.runs)
            <= 4096
        )
        assigned.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert assigned == histogram and len(plan) <= 3 * 4096


def test_sample_corpus_packing_is_lossless_with_little_padding(
    spark, small_data, sample_documents
):
    pieces = records(queries.packed_pieces(spark, small_data))
    encode = load_reference_tokenizer(WORDS)
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, row in sample_documents.items():
        ids = np.array([*encode(row["text"]), 2], "<u4")
        offset = 0
        for piece in pieces_by_doc[doc_id]:
            piece_tokens = ids[offset : offset + piece["length"]]
            assert (piece["start"], piece["doc_tokens"]) == (offset, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(piece_tokens.tobytes())
            offset += piece["length"]
        assert offset == len(ids)
    sequences = assert_contiguous_packing(pieces, 4096)
    assert sum(piece["length"] for piece in pieces) > 0.99 * 4096 * len(sequences)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = make_edge_case_rows() + [(n, "same length") for n in range(99)]
    encode = load_reference_tokenizer(WORDS)
    packed_df = pack_documents(
        documents(spark, rows), Tokenizer.load(WORDS), end_id=2, capacity=100
    )
    assert_contiguous_packing(records(packed_df), 100)
    actual = Counter()
    for sequence in records(assemble_sequences(packed_df, pad_id=7, capacity=100)):
        ids, n_tokens = np.frombuffer(sequence["ids"], "<u4"), sequence["n_tokens"]
        assert ids[n_tokens:].tolist() == [7] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
        pieces = map(tuple, np.split(ids[:n_tokens], sequence["offsets"][1:]))
        actual.update(zip(sequence["doc_ids"], pieces))
    encoded = [(doc_id, (*encode(text), 2)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )


def test_sequence_positions_ignore_row_order_and_extra_columns(spark):
    schema = (
        "doc_id LONG, start LONG, length LONG, piece STRING, rank STRING, offset STRING"
    )
    rows = [
        (doc_id, 0, 1 + doc_id % 7, "kept", "too", "stale") for doc_id in range(200)
    ]
    assigned = tuples(assign_sequence_positions(table(spark, rows, schema), 16))
    reordered_df = table(spark, rows[::-1], schema).repartition(5)
    assert_same_rows(tuples(assign_sequence_positions(reordered_df, 16)), assigned)
    assert {row[3:5] for row in assigned} == {("kept", "too")}
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_sequence_positions(table(spark, rows, schema), 4)


def test_empty_input_returns_no_pieces(spark):
    assert (
        tuples(pack_documents(documents(spark, []), Tokenizer.load(WORDS), end_id=2))
        == []
    )
