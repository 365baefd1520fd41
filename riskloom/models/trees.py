"""Node table representation used for storage and inference by both forest types."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from riskloom.functions import vectors
from riskloom.runtime import materialize
from riskloom.settings import FOREST_BYTES

# Size of a node in task memory: a double, two 32-bit child indices and a 16-bit feature index.
_NODE_BYTES = 18
# Each task also holds a bitset per split in the trees' top levels; this limit bounds their size.
_TREES_PER_GROUP = 400


class Trees:
    """Binary trees over a feature array. Rows at or below a split's threshold go left.

    ``nodes`` is keyed by contiguous, zero-based ``tree_id`` and ``node_id``; node 0 is the root.
    Splits use ``feature_no``, ``threshold``, ``left_id`` and ``right_id``; leaves use ``value``.

    The forest's size is estimated before any tree is collected to the driver. A forest over the
    size limit is applied in groups of trees, with one pass over the data per group.
    """

    def __init__(self, nodes: DataFrame, max_depth: int) -> None:
        self.nodes = nodes
        self.max_depth = max_depth

    def with_mean_leaf_value(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, the leaf value for each row's ``features`` averaged across trees."""
        *earlier_groups, last_group = self._stands
        df = df.withColumn(output_col, lit(0.0))
        for tree_ids in earlier_groups:
            broadcast_trees = self._broadcast(tree_ids)
            df = materialize(_accumulate_leaf_values(df, output_col, broadcast_trees))
            broadcast_trees.unpersist()
        return _accumulate_leaf_values(df, output_col, self._last_stand).withColumn(
            output_col, col(output_col) / last_group.stop
        )

    @cached_property
    def _stands(self) -> list[range]:
        num_trees, max_nodes = self.nodes.selectExpr(
            "max(tree_id) + 1", "max(node_id) + 1"
        ).first()
        group_size = max(
            FOREST_BYTES.of(self.nodes.sparkSession) // (max_nodes * _NODE_BYTES), 1
        )
        group_size = min(group_size, _TREES_PER_GROUP)
        return [
            range(i, min(i + group_size, num_trees))
            for i in range(0, num_trees, group_size)
        ]

    @cached_property
    def _last_stand(self) -> Broadcast:
        return self._broadcast(self._stands[-1])

    def _broadcast(self, tree_ids: range) -> Broadcast:
        nodes = self.nodes.where(
            f"tree_id >= {tree_ids.start} AND tree_id < {tree_ids.stop}"
        )
        table = nodes.selectExpr(
            "tree_id",
            "node_id",
            "smallint(coalesce(feature_no, 0)) AS feature",
            "IF(left_id IS NULL, value, threshold) AS number",
            "coalesce(left_id, node_id) AS left_id",
            "coalesce(right_id, node_id) AS right_id",
        ).toArrow()
        table = table.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        columns = {name: table[name].to_numpy() for name in table.column_names}
        root_offsets = np.arange(table.num_rows, dtype=np.int32) - columns["node_id"]
        tree_arrays = {
            "depth": self.max_depth,
            "roots": np.flatnonzero(columns["node_id"] == 0),
            "feature": columns["feature"],
            "number": columns["number"],
            "children": np.column_stack(
                [root_offsets + columns["left_id"], root_offsets + columns["right_id"]]
            ).ravel(),
        }
        return self.nodes.sparkSession.sparkContext.broadcast(
            vectors.compile_trees(tree_arrays)
        )


def _accumulate_leaf_values(
    df: DataFrame, sum_col: str, broadcast_trees: Broadcast
) -> DataFrame:
    @arrow_udf("double")
    def traverse_trees(sums: pa.Array, features: pa.Array) -> pa.Array:
        matrix = vectors.to_matrix(features)
        return pa.array(
            vectors.add_leaf_values(sums.to_numpy(), matrix, broadcast_trees.value)
        )

    return df.withColumn(sum_col, traverse_trees(sum_col, "features"))
