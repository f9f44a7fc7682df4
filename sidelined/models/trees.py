"""Weighted gradient-boosted trees with early stopping.

Small tables are trained with MLlib and large ones with ``boosting``, which follows the same algorithm but uses its own
seeded sampling. Both produce an MLlib model.
"""

import math
import threading
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import islice

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.columns import TARGET_COLUMN
from sidelined.functions.targets import days_from_log, sample_weight
from sidelined.models.boosting import Grown, bin_edges, grow_trees, pack_rows
from sidelined.models.encoding import Encoding
from sidelined.models.ensembles import as_ensemble
from sidelined.models.sharding import spread_by_key
from sidelined.runtime.folders import replacing
from sidelined.runtime.intermediates import materialize
from sidelined.sources.tables import overwrite_table, create_small_df, get_table_path

EARLY_STOPPING_PATIENCE = 50
SHARD_ROWS = 16_384

# Shards are added in sets of this size, and grow to this multiple of their base size before another set is added.
SHARDS_PER_SET = 12
MAX_SHARD_SIZE_FACTOR = 64

# If early stopping has not triggered, the next fit may use this many times as many trees.
GROWTH_FACTOR = 4

# MLlib has less startup overhead per pass than Python tasks, but a higher per-row cost. It is faster up to this size.
MAX_MLLIB_ROWS = 500_000


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. ``learning_rate`` is the fraction of a leaf's mean residual that each tree adds.

    The default of 64 leaves corresponds to a depth of 6. MLlib initializes with a full-weight first tree rather than a
    constant, and subsamples columns per node.
    """

    max_trees: int = 500
    learning_rate: float = 0.05
    max_leaves: int = 64
    row_fraction: float = 0.8
    column_fraction: float = 0.8
    min_leaf_rows: int = 20
    seed: int = 42

    @property
    def max_depth(self) -> int:
        """The minimum depth that allows ``max_leaves`` leaves, since MLlib grows trees level by level."""
        return (self.max_leaves - 1).bit_length()


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble and its feature encoding. Models fitted on large tables also keep their trees in ``grown``."""

    encoding: Encoding
    ensemble: GBTRegressionModel
    grown: Grown | None = field(default=None, repr=False, compare=False)

    @property
    def tree_count(self) -> int:
        """The number of trees in the ensemble."""
        return self.ensemble.getNumTrees

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_log`` and ``predicted_days``, which can be negative."""
        encoded_df = _with_features(df, self.encoding)
        scored_df = (
            self.grown.transform(_features_to_arrays(encoded_df))
            if self.grown
            else self.ensemble.transform(encoded_df)
        )
        return scored_df.selectExpr(
            *df.columns,
            "prediction AS predicted_log",
            f"{days_from_log('prediction')} AS predicted_days",
        )

    def errors(self, val: "TreeRows") -> list[float]:
        """Return the mean absolute error on the log target after each boosting iteration."""
        if self.grown:
            return self.grown.errors(val.as_arrays)
        return self.ensemble.evaluateEachIteration(val.rows, "absolute")

    def first_trees(self, spark: SparkSession, num_trees: int) -> "TreeModel":
        """Return the model truncated to ``num_trees`` trees. The public MLlib constructor has no Python wrapper."""
        if num_trees == self.tree_count:
            return self
        java_model = self.ensemble._java_obj
        regression = spark._jvm.org.apache.spark.ml.regression
        trees = spark.sparkContext._gateway.new_array(
            regression.DecisionTreeRegressionModel, num_trees
        )
        spark._jvm.System.arraycopy(java_model.trees(), 0, trees, 0, num_trees)
        weights = spark._jvm.java.util.Arrays.copyOf(
            java_model.treeWeights(), num_trees
        )
        truncated_model = regression.GBTRegressionModel(
            java_model.uid(), trees, weights
        )
        grown = self.grown and self.grown._replace(trees=self.grown.trees[:num_trees])
        return TreeModel(self.encoding, GBTRegressionModel(truncated_model), grown)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the ensemble and its encoding to a directory."""
        with replacing(spark, model_dir) as output_dir:
            self.ensemble.save(f"{output_dir}/ensemble")
            overwrite_table(
                create_small_df(
                    spark, [(list(self.encoding.names),)], "names array<string>"
                ),
                output_dir,
                "encoding",
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TreeModel":
        """Load a model written by ``save``."""
        feature_names = spark.read.parquet(
            get_table_path(model_dir, "encoding")
        ).first()["names"]
        return cls(
            Encoding(tuple(feature_names)),
            GBTRegressionModel.load(f"{model_dir}/ensemble"),
        )


@dataclass(frozen=True)
class TreeRows:
    """Encoded and weighted rows, materialized once for reuse across fits."""

    encoding: Encoding
    rows: DataFrame
    row_count: int
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        encoding: Encoding,
        shard_rows: int = SHARD_ROWS,
        weighted: bool = True,
    ) -> "TreeRows":
        """Encode and shard labelled rows. Use ``weighted=False`` for validation data to get an unweighted mean error."""
        row_count = labelled_df.count()
        if not row_count:
            raise ValueError("there are no rows to fit or validate on")
        sharded_df = spread_by_key(labelled_df, shard_count(row_count, shard_rows))
        weight_expr = sample_weight(TARGET_COLUMN) if weighted else "1D"
        df = _with_features(sharded_df, encoding).selectExpr(
            "features", f"{TARGET_COLUMN} AS label", f"{weight_expr} AS weight"
        )
        return cls(encoding, materialize(df), row_count)

    @property
    def as_arrays(self) -> DataFrame:
        """The rows with ``features`` as an array instead of an MLlib vector."""
        return _features_to_arrays(self.rows)

    def binned(self) -> tuple[list[np.ndarray], DataFrame]:
        """Return the bin edges and materialized blocks, computed once and shared by concurrent fits."""
        with self._binning:
            return self._binned

    @cached_property
    def _binned(self) -> tuple[list[np.ndarray], DataFrame]:
        edges = bin_edges(self.as_arrays, len(self.encoding.names))
        return edges, materialize(pack_rows(self.as_arrays, edges))


def shard_count(row_count: int, shard_rows: int = SHARD_ROWS) -> int:
    """Return the number of training shards: one per ``shard_rows`` rows for small inputs, larger shards beyond that.

    Every level of every tree launches one task per shard, and each task shuffles one histogram per node regardless of
    its row count. Over thousands of levels, this overhead exceeds the cost of scanning a small shard.
    """
    uncapped_count = math.ceil(row_count / shard_rows)
    return min(
        uncapped_count,
        SHARDS_PER_SET
        * math.ceil(uncapped_count / (SHARDS_PER_SET * MAX_SHARD_SIZE_FACTOR)),
    )


def fit_trees(train: TreeRows, settings: TreeSettings) -> TreeModel:
    """Fit ``max_trees`` trees to the log target with squared error loss."""
    if train.row_count > MAX_MLLIB_ROWS:
        [model] = _fit_incrementally(train, settings, [settings.max_trees])
        return model
    estimator = GBTRegressor(
        weightCol="weight",
        maxIter=settings.max_trees,
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.column_fraction)),
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    return TreeModel(train.encoding, estimator.fit(train.rows))


def fit_until_no_gain(
    train: TreeRows,
    val: TreeRows,
    settings: TreeSettings,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> tuple[TreeModel, list[float]]:
    """Fit with early stopping. Return the model at its best iteration and the validation error after each tree.

    MLlib supports neither patience nor warm starts, but a longer fit begins with the same trees as a shorter one, so
    increasingly large ensembles are fitted until early stopping triggers. The shorter fits total at most a third as
    many trees as the last. On large tables, each fit resumes from the previous one.
    """
    lengths = [settings.max_trees]
    while lengths[-1] // GROWTH_FACTOR > patience:
        lengths.append(lengths[-1] // GROWTH_FACTOR)
    fit_fn = (
        _fit_incrementally if train.row_count > MAX_MLLIB_ROWS else _fit_from_scratch
    )
    with closing(fit_fn(train, settings, reversed(lengths))) as models:
        for model in models:
            val_errors = truncate_at_early_stop(model.errors(val), patience)
            best_tree_count = val_errors.index(min(val_errors)) + 1
            if len(val_errors) == best_tree_count + patience:
                break
    return model.first_trees(val.rows.sparkSession, best_tree_count), val_errors


def truncate_at_early_stop(
    errors: Iterable[float], patience: int = EARLY_STOPPING_PATIENCE
) -> list[float]:
    """Return the errors up to the point where ``patience`` consecutive iterations have not improved on the best."""
    history, best_index = [], 0
    for index, error in enumerate(errors):
        history.append(error)
        if error < history[best_index]:
            best_index = index
        if index - best_index >= patience:
            break
    return history


def _fit_from_scratch(
    train: TreeRows, settings: TreeSettings, lengths: Iterable[int]
) -> Iterator[TreeModel]:
    return (
        fit_trees(train, replace(settings, max_trees=num_trees))
        for num_trees in lengths
    )


def _fit_incrementally(
    train: TreeRows, settings: TreeSettings, lengths: Iterable[int]
) -> Iterator[TreeModel]:
    rates = (
        settings.learning_rate / 2,
        settings.row_fraction,
        settings.column_fraction,
    )
    if (
        not all(0 < rate <= 1 for rate in rates)
        or min(settings.max_trees, settings.min_leaf_rows) < 1
    ):
        raise ValueError(f"settings out of range: {settings}")
    (edges, packed_df), trees = train.binned(), []
    with closing(grow_trees(train.as_arrays, edges, settings, packed_df)) as tree_iter:
        for num_trees in lengths:
            trees += islice(tree_iter, num_trees - len(trees))
            ensemble = as_ensemble(train.rows.sparkSession, trees, edges)
            yield TreeModel(train.encoding, ensemble, Grown(tuple(trees), edges))


def _features_to_arrays(df: DataFrame) -> DataFrame:
    return df.withColumn("features", vector_to_array("features"))


def _with_features(df: DataFrame, encoding: Encoding) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.expr(encoding.vector)))
