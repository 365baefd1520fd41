"""Near-duplicate document detection using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted list of MinHash signatures. Adjacent entries form candidate pairs, ranked by
common prefix length. The required length adapts to bucket size: sharing the root bucket is enough
in small buckets, while large buckets require a longer prefix. Candidates are verified against
their full shingle sets, and the remaining pairs in each bucket are resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, expr

from riskloom.functions.expressions import add_columns
from riskloom.llm.batches import (
    TextBatch,
    Columns,
    map_texts,
    matrix_to_list_array,
    apply_text_udf,
)
from riskloom.llm.documents import unwrap_documents, wrap_documents
from riskloom.llm.joins import filter_by_row_keys, with_group_aggregates
from riskloom.llm.linking import select_top_pairs, hub_pairs, link_similar, with_classes
from riskloom.llm.minhash import (
    SHINGLE_SET_SCHEMA,
    ShingleSets,
    Similarity,
    lsh_buckets,
)
from riskloom.llm.words import Words
from riskloom.operators.skew import LookupTable
from riskloom.runtime import materialize

# Maximum number of MinHash values used for root buckets across all trees.
_ROOT_HASHES = 192

# Number of levels below the root, and the bits each level takes from an additional MinHash value.
_LEVELS = 4
_LEVEL_BITS = 7

# Buckets larger than _REGION_MEMBERS use one more prefix level each time their size doubles.
# Identical paths cannot be split at any depth, so large buckets are also salted into sorted runs.
_REGION_MEMBERS = 8
_RUN_MEMBERS = 256


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Text is split on whitespace and ASCII-lowercased. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's minimum ID), ``kept`` (whether the row has that ID) and
    ``group_size``.

    A text shorter than the shingle size forms a single shingle, and a text with no words never
    matches. Each row is grouped by its own text, even if IDs are duplicated. A null ID is the
    minimum only if every ID in the group is null.
    """
    return _with_duplicate_groups(wrap_documents(documents), similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(first.doc_id, doc_id) AS component_id",
        "first IS NULL OR first.doc_id <=> doc_id AS kept",
        "nvl(count, 1) AS group_size",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_duplicates` group, choosing the minimum ID."""
    wrapped_df = wrap_documents(documents)
    duplicates_df = _with_duplicate_groups(wrapped_df, similarity).where("count > 1")
    dedup_lookup = LookupTable.build(
        duplicates_df.groupBy("row_key")
        .agg(expr("any(row_key = first.row_key) AS stays"), count("*").alias("count"))
        .where("NOT stays OR count > 1")
    )
    flagged_df = dedup_lookup.attach_counted(wrapped_df, ["row_key"], dedup_lookup.rows)
    deduped_df = flagged_df.where("stays IS NULL")
    if dedup_lookup.rows.where("stays").count():
        deduped_df = deduped_df.union(
            flagged_df.where("stays").dropDuplicates(["row_key"])
        )
    return unwrap_documents(deduped_df, documents)


def _with_duplicate_groups(df: DataFrame, similarity: Similarity) -> DataFrame:
    """Add each group's ``count`` and ``first`` row to its members, or nulls for singletons."""
    sketches = materialize(_build_sketches(df, similarity))
    nodes = materialize(
        sketches.groupBy("node").agg(
            count("*").alias("count"),
            F.min("row_key").alias("row_key"),
            *(any_value(name).alias(name) for name in ("n_shingles", "bucket", "path")),
        )
    )
    entries = nodes.where("n_shingles > 0").selectExpr(
        "node", "inline(arrays_zip(bucket, path))"
    )
    members = materialize(with_group_aggregates(entries, "bucket"))
    large_bucket_members = members.where(f"count > {_REGION_MEMBERS}")
    candidate_pairs = _prefix_neighbours(members).union(hub_pairs(large_bucket_members))

    def shingle_batches(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        return (_build_shingle_sets(batch, similarity).columns() for batch in batches)

    shingle_sets = map_texts(
        filter_by_row_keys(df, nodes.join(members, "node", "semi")),
        shingle_batches,
        SHINGLE_SET_SCHEMA,
    )
    components = link_similar(
        members, candidate_pairs, shingle_sets, similarity.percent
    )
    clustered_df = with_classes(sketches.drop("bucket", "path"), components, nodes)
    first_row_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"
    return with_group_aggregates(clustered_df, "class", first_row_expr, how="left")


def _build_shingle_sets(batch: TextBatch, similarity: Similarity) -> ShingleSets:
    words = Words.split(batch.texts)
    return ShingleSets.of(
        words.hashes(), words.bounds[:-1], words.counts, similarity.shingle_words
    )


def _build_sketches(df: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's root ``bucket`` and ``path`` in every tree."""
    root_depth = similarity.longest_key(_ROOT_HASHES)
    n_trees = similarity.tries(root_depth)

    def sketch_batch(batch: TextBatch) -> Columns:
        shingle_sets = _build_shingle_sets(batch, similarity)
        signatures = shingle_sets.signatures(n_trees, root_depth + _LEVELS)
        # Drop the lowest bit, which is always set in a MinHash value.
        levels = (signatures[:, :, root_depth:] >> 1) % (1 << _LEVEL_BITS)
        paths = (levels << _LEVEL_BITS * np.arange(_LEVELS)[::-1]).sum(axis=2)
        return {
            "n_shingles": shingle_sets.sizes,
            "node": shingle_sets.nodes(),
            "bucket": matrix_to_list_array(lsh_buckets(signatures[:, :, :root_depth])),
            "path": matrix_to_list_array(paths),
        }

    schema = "n_shingles BIGINT, node BIGINT, bucket ARRAY<BIGINT>, path ARRAY<INT>"
    sketches = df.select(
        "doc_id", "row_key", apply_text_udf(sketch_batch, schema).alias("sketch")
    )
    # Empty shingle sets are identical but must not match, so use the row key as their node ID.
    node_override = {"node": "IF(n_shingles = 0, row_key, node)"}
    return add_columns(sketches.select("doc_id", "row_key", "sketch.*"), node_override)


def _prefix_neighbours(members: DataFrame) -> DataFrame:
    """Return each node's neighbours with the longest common prefix across all trees.

    Each pair is keyed by its larger node ID so that the top-ranked pairs do not form cycles.
    """

    def prefix_expr(path: str, levels: int | str) -> str:
        return f"shiftright({path}, {_LEVEL_BITS} * ({_LEVELS} - {levels}))"

    depth = f"int(least(greatest(ceil(log2(count / {_REGION_MEMBERS})), 0), {_LEVELS}))"
    window_spec = (
        "PARTITION BY bucket, region, run ORDER BY path, xxhash64(bucket, node)"
    )
    adjacent_df = add_columns(
        members,
        {
            "region": prefix_expr("path", depth),
            "run": f"pmod(node, ceil(count / {_RUN_MEMBERS}))",
        },
        {"before": f"lag(struct(node, path)) OVER ({window_spec})"},
    )
    common_levels = " + ".join(
        f"int({prefix_expr('path', levels)} = {prefix_expr('before.path', levels)})"
        for levels in range(1, _LEVELS + 1)
    )
    pairs = adjacent_df.where("before IS NOT NULL").selectExpr(
        "greatest(node, before.node) AS node",
        "least(node, before.node) AS other",
        f"{common_levels} AS common_levels",
    )
    return select_top_pairs(pairs, "struct(max(common_levels), count(*))")
