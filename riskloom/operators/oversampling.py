"""Balance a training set with synthetic frauds (SMOTE; Chawla et al., JAIR 2002).

Training rows have a unique ``row_id``, an array ``features`` and the label ``is_fraud``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import array, alias_expressions
from riskloom.functions.randomness import DEFAULT_SEED, seeded_choice, seeded_uniform
from riskloom.operators.neighbour_graph import approximate_neighbours
from riskloom.operators.neighbours import NUM_NEIGHBOURS, nearest_neighbours
from riskloom.operators.ordering import number_rows
from riskloom.operators.sampling import class_counts
from riskloom.settings import BROADCAST_BYTES

_SAMPLES_PER_TASK = 100_000


def generate_synthetic_frauds(
    train_df: DataFrame, seed: int = DEFAULT_SEED, exact_neighbours: bool = True
) -> DataFrame:
    """Generate enough synthetic frauds for the fraud count to match the legitimate count.

    Each sample is interpolated at a random fraction ``gap`` between a random fraud (``row_id``)
    and a randomly chosen one of its five nearest fraud neighbours (``neighbour_id``).
    """
    spark = train_df.sparkSession
    counts = class_counts(train_df)
    legitimate_count = counts.get(0, 0)
    fraud_count = counts.get(1, 0)
    if fraud_count <= NUM_NEIGHBOURS:
        raise ValueError(
            f"Oversampling needs {NUM_NEIGHBOURS + 1} frauds, but there are {fraud_count}"
        )

    fraud_df = train_df.where("is_fraud = 1").select("row_id", "features")
    find_neighbours = nearest_neighbours if exact_neighbours else approximate_neighbours
    pairs = (
        find_neighbours(fraud_df, NUM_NEIGHBOURS, seed)
        .join(fraud_df.toDF("row_id", "origin"), "row_id")
        .join(fraud_df.toDF("neighbour_id", "target"), "neighbour_id")
    )
    # Every fraud has the same number of neighbours, so sampling a pair picks both uniformly.
    numbered_pairs = number_rows(pairs, ["row_id", "neighbour_no"], "line_no", first=0)
    num_features = numbered_pairs.rows.selectExpr("size(origin)").first()[0]
    fits_broadcast = numbered_pairs.total * (
        16 * num_features + 128
    ) <= BROADCAST_BYTES.of(spark)

    sample_exprs = {
        "sample_no": "id",
        "line_no": seeded_choice(f"{numbered_pairs.total}L", seed, "line", "id"),
        "gap": seeded_uniform(seed, "gap", "id"),
    }
    # Per-feature expressions use codegen, whereas a lambda would be interpreted for every element.
    feature_exprs = (
        f"origin[{i}] + gap * (target[{i}] - origin[{i}])" for i in range(num_features)
    )
    num_samples = max(legitimate_count - fraud_count, 0)
    return (
        spark.range(
            1, num_samples + 1, numPartitions=num_samples // _SAMPLES_PER_TASK + 1
        )
        .select(*alias_expressions(sample_exprs))
        .join(
            broadcast(numbered_pairs.rows) if fits_broadcast else numbered_pairs.rows,
            "line_no",
        )
        .selectExpr(
            "sample_no",
            "row_id",
            "neighbour_id",
            "gap",
            f"{array(feature_exprs)} AS features",
            "1 AS is_fraud",
        )
    )


def balanced_training_set(train_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union the real and synthetic rows, assigning synthetic ids above the highest real id."""
    max_id = train_df.selectExpr("max(row_id)").first()[0]
    return train_df.selectExpr(
        "row_id", "features", "is_fraud", "false AS is_synthetic"
    ).union(
        synthetic_df.selectExpr(
            f"{max_id}L + sample_no", "features", "is_fraud", "true"
        )
    )
