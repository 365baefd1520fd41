"""Model training configuration."""

from __future__ import annotations

from dataclasses import dataclass

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.operators.sampling import NUM_FOLDS, TEST_FRACTION


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and evaluation settings for both forests.

    Attributes:
        trees: Number of trees in each of the two forests.
        max_depth: Maximum depth of a random forest tree.
        min_leaf_rows: Minimum number of rows in a random forest leaf.
        bins: Number of quantile bins per feature used to find candidate splits.
        most_rows: Approximate limit on labelled rows for the random forest. Larger datasets are
            downsampled, with up to half the sample going to the minority class. None uses all rows.
        balance_classes: Whether to give both classes the same total weight.
        contamination: Fraction of training rows that the isolation forest flags as anomalies.
        oversample: Whether to add synthetic fraud examples until the classes are the same size.
        exact_neighbours: Whether oversampling uses exact or approximate nearest neighbour search.
        test_share: Fraction of rows held out as the test set.
        folds: Number of cross-validation folds; 0 skips cross-validation.
        seed: Seed for all random operations.
    """

    trees: int = 200
    max_depth: int = 15
    min_leaf_rows: int = 2
    bins: int = 32
    most_rows: int | None = None
    balance_classes: bool = True
    contamination: float = 0.02
    oversample: bool = False
    exact_neighbours: bool = True
    test_share: float = TEST_FRACTION
    folds: int = NUM_FOLDS
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.trees < 1:
            raise ValueError(f"A forest has at least 1 tree, not {self.trees}")
        if self.most_rows is not None and self.most_rows < 1:
            raise ValueError(f"A forest needs at least 1 row, not {self.most_rows}")
        if not 0 <= self.contamination <= 1:
            raise ValueError(
                f"Contamination lies between 0 and 1, not at {self.contamination}"
            )

    @property
    def holds_out_first_fold(self) -> bool:
        """Whether the test split is one fold in size, so holdout and fold 0 can share a forest."""
        return self.folds > 0 and self.test_share == 1 / self.folds


DEFAULT_TRAINING = TrainingSettings()
