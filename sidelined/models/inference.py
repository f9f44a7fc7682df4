"""Batch and streaming inference with two-head networks, without a shuffle.

Only the matrix multiplications run in Python, on Arrow batches. Each scoring function adds ``probability``,
``log_days`` and ``predicted_days``; the last is null for a row with a null input, and infinite on overflow. With
``floor``, negative predictions are clipped to 0.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.sql import array_literal
from sidelined.functions.targets import days_from_log, nan_to_null
from sidelined.models.bundles import Bundle
from sidelined.models.encoding import Encoding
from sidelined.models.network import forward
from sidelined.operators.folding import as_matrix
from sidelined.runtime.shipping import ship_package


def score(rows: DataFrame, bundle: Bundle, floor: bool = False) -> DataFrame:
    """Score every row with one network."""
    return _score(rows, [bundle], "array(0)", floor).drop("model_index")


def score_with_all_models(
    rows: DataFrame, bundles: Sequence[Bundle], floor: bool = False
) -> DataFrame:
    """Return one row per input row and network, identified by ``model_index``. Features are sent to Python once."""
    return _score(rows, bundles, array_literal(range(len(bundles))), floor)


def score_with_selected_model(
    rows: DataFrame, bundles: Sequence[Bundle], index_expr: str, floor: bool = False
) -> DataFrame:
    """Score each row with the network selected by the SQL expression ``index_expr``; -1 selects none."""
    return _score(rows, bundles, f"array({index_expr})", floor)


def lookup_by_model_index(values: Sequence[str | float | None], data_type: str) -> str:
    """Return a SQL expression that looks up the value at a scored row's ``model_index``."""
    return f"get(CAST({array_literal(values)} AS ARRAY<{data_type}>), model_index)"


def model_id_expr(bundles: Sequence[Bundle]) -> str:
    """Return a SQL expression for the id of the bundle that scored a row."""
    return lookup_by_model_index([bundle.model_id for bundle in bundles], "bigint")


def _score(
    rows: DataFrame, bundles: Sequence[Bundle], indices_expr: str, floor: bool
) -> DataFrame:
    """Score each row once per model index in the SQL array expression ``indices_expr``."""
    shared_encoding = Encoding(
        tuple(sorted({name for bundle in bundles for name in bundle.encoding.names}))
    )
    num_features = len(shared_encoding.names)
    networks = [
        (
            [shared_encoding.names.index(name) for name in bundle.encoding.names],
            bundle.layers,
        )
        for bundle in bundles
    ]
    ship_package(rows.sparkSession)

    @F.arrow_udf("array<struct<model_index: int, logit: double, log_days: double>>")
    def predict_batch(vectors: pa.Array, selected_models: pa.Array) -> pa.Array:
        features = as_matrix(vectors, num_features)
        lengths = selected_models.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(features)), lengths)
        model_indices = selected_models.flatten().to_numpy()
        head_outputs = np.full((len(model_indices), 2), np.nan)
        for index, (feature_indices, layers) in enumerate(networks):
            mask = model_indices == index
            head_outputs[mask] = forward(
                layers, features[row_indices[mask]][:, feature_indices]
            )
        results = pa.StructArray.from_arrays(
            [model_indices, *head_outputs.T], names=["model_index", "logit", "log_days"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *lengths], dtype=np.int32), results
        )

    outputs = predict_batch(
        F.expr(shared_encoding.vector), F.expr(f"CAST({indices_expr} AS ARRAY<INT>)")
    )
    scored_df = rows.select("*", F.inline(outputs)).selectExpr(
        "* EXCEPT (logit)", "1 / (1 + exp(-logit)) AS probability"
    )
    return scored_df.selectExpr(
        "*",
        f"{nan_to_null(days_from_log('probability * log_days', floor))} AS predicted_days",
    )
