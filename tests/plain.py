"""Brute-force reference implementations in pandas and plain Python, used to verify the library's results."""

import csv
import io
import re

import numpy as np
import pandas as pd

from sidelined.columns import NUMERIC_FEATURES, TARGET_COLUMN

DECIMAL_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def to_sorted_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by player and season."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(["player_id", "season_id"], ignore_index=True)
    )


def encoded_names(train_df: pd.DataFrame) -> list[str]:
    return sorted(
        [*NUMERIC_FEATURES, *("position_group=" + train_df.position_group.unique())]
    )


def encode(df: pd.DataFrame, feature_names) -> np.ndarray:
    return (
        pd.get_dummies(df, prefix_sep="=")
        .reindex(columns=list(feature_names), fill_value=0)
        .to_numpy(float)
    )


def ridge(train_df: pd.DataFrame) -> pd.Series:
    """Return ridge coefficients by name, solved as least squares with one extra row per penalized coefficient."""
    feature_names = encoded_names(train_df)
    design_matrix = np.column_stack(
        [encode(train_df, feature_names), np.ones(len(train_df))]
    )
    augmented_matrix = np.vstack(
        [design_matrix, np.eye(len(feature_names), len(feature_names) + 1)]
    )
    coefficients = np.linalg.lstsq(
        augmented_matrix, [*train_df[TARGET_COLUMN], *np.zeros(len(feature_names))]
    )[0]
    return pd.Series(coefficients, [*feature_names, "intercept"])


def predict_ridge_days(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    model = ridge(train_df)
    return np.expm1(
        (encode(df, model.index[:-1]) * model.to_numpy()[:-1]).sum(axis=1)
        + model["intercept"]
    )


def predict_network_heads(
    bundle: dict, df: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Predict injury probability and log-days using a stored model bundle row."""
    hidden1 = np.maximum(
        encode(df, bundle["encoded_names"]) @ np.transpose(bundle["w1"]) + bundle["b1"],
        0,
    )
    hidden2 = np.maximum(hidden1 @ np.transpose(bundle["w2"]) + bundle["b2"], 0)
    return (
        1 / (1 + np.exp(-hidden2 @ bundle["w_prob"] - bundle["b_prob"])),
        hidden2 @ bundle["w_days"] + bundle["b_days"],
    )


def predict_network_days(bundle: dict, df: pd.DataFrame) -> np.ndarray:
    return np.expm1(np.multiply(*predict_network_heads(bundle, df)))


def compute_network_loss(bundle: dict, df: pd.DataFrame) -> float:
    probability, log_days = predict_network_heads(bundle, df)
    is_injured = df[TARGET_COLUMN].to_numpy() > 0
    cross_entropy = -np.log(np.where(is_injured, probability, 1 - probability)).mean()
    return (
        cross_entropy
        + bundle["reg_weight"] * np.abs(log_days - df[TARGET_COLUMN])[is_injured].mean()
    )


def get_latest_release(records: list[dict]) -> dict:
    return max(records, key=lambda record: (record["released_at"], record["model_id"]))


def scores(actual, predicted) -> tuple:
    """Return the row count, MAE, Spearman correlation and top-decile precision. Inputs must be sorted by key."""
    actual = pd.Series(np.asarray(actual))
    predicted = pd.Series(np.asarray(predicted))
    has_constant_input = min(actual.nunique(), predicted.nunique()) < 2
    top_decile = actual[
        np.argsort(-predicted.to_numpy(), kind="stable")[: len(actual) // 10]
    ]
    return (
        len(actual),
        (actual - predicted).abs().mean(),
        None if has_constant_input else actual.rank().corr(predicted.rank()),
        (top_decile > 0).mean() if len(top_decile) else None,
    )
