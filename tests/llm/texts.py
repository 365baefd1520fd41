"""Test documents and pure-Python reference implementations for the operators.

All texts are synthetic.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.llm import components, language_model, linking
from tests.support import LARGE_TABLE_CONF, table

# Low thresholds so that a few dozen documents exercise every large-corpus code path.
LARGE_CORPUS_CONF = {
    **LARGE_TABLE_CONF,
    components.EDGES_PER_TASK.key: 40,
    linking.BLOCK_SHINGLES.key: 500,
    language_model.BLOCK_BYTES.key: 500,
}

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    *(
        "row_key",
        "others",
        "count",
        "node",
        "class",
        "bucket",
        "spans",
        "item_ids",
        "n_words",
    ),
    *(
        "verdict",
        "kept",
        "score",
        "label",
        "start",
        "length",
        "content",
        "stays",
        "found",
    ),
    *(
        "_salt",
        "_pieces",
        "seniority",
        "training",
        "block",
        "given",
        "with.dot",
        "with space",
    ),
)

SYLLABLES = ("ka", "to", "mi", "su", "re", "no")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One",
    "two words",
    "\n\nÉcole ÉCOLE école İ ß \U0001f600 x\x00y\x01 \x1f z\r\n",
    "中文没有空格也是一个词",
    "#*$%&|<> 123 ... <|endoftext|> </s> it's  é ́",
    "same line\n same line\nsame line\n\n\nsame line",
    "la " * 70,
]


def random_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``n_words`` random words, about a third from a small set of common words."""
    rng = random.Random(str(seed))
    sizes = (1 if rng.random() < 1 / 3 else rng.randint(3, 5) for _ in range(n_words))
    return " ".join("".join(rng.choices(syllables, k=size)) for size in sizes)


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge-case rows, including a text longer than a batch, duplicates and a null id."""
    rows = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (1100, random_text("repeated", 30))
    same_id_rows = [(1101, random_text("first", 20)), (1101, random_text("second", 20))]
    long_row = (-5, random_text("long", 170_000))
    null_id_row = (None, random_text(0, 25))
    return [*rows, long_row, duplicate_row, duplicate_row, *same_id_rows, null_id_row]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with id, text, ``extra_ddl`` and clashing columns."""
    df = table(
        spark, rows, f"doc_id BIGINT, text STRING{extra_ddl and ', '}{extra_ddl}"
    ).repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def words_of(
    text: str | None, fold_case: bool = True, pattern: str = WORD_PATTERN
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if fold_case else text)


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles(words: Sequence[str], shingle_size: int) -> set[tuple[str, ...]]:
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def cluster_by_similarity(
    sets: Sequence[set], threshold_pct: int = 80
) -> dict[int, int]:
    """Cluster sets by Jaccard similarity and map each index to the lowest index in its cluster."""

    def is_similar(i: int, j: int) -> bool:
        intersection = len(sets[i] & sets[j])
        union = len(sets[i]) + len(sets[j]) - intersection
        return intersection > 0 and 100 * intersection >= threshold_pct * union

    indices = range(len(sets))
    return find_connected_components(
        indices, (pair for pair in combinations(indices, 2) if is_similar(*pair))
    )


def positions_to_spans(places: Iterable[int]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for position in sorted(set(places)):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans
