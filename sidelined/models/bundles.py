"""Network persistence. A bundle is one table row with everything needed for scoring: encoding, weights and settings.

A model directory contains a ``model_bundles`` table, so a newly trained model is served exactly like a released one.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.columns import FEATURE_COLUMNS
from sidelined.functions.sql import is_in
from sidelined.models.encoding import Encoding
from sidelined.models.network import Layers, flatten, layer_widths
from sidelined.runtime.folders import replacing
from sidelined.sources.schemas import BUNDLES, SCHEMAS, to_ddl
from sidelined.sources.tables import (
    table_exists,
    overwrite_table,
    read_table,
    create_small_df,
    get_table_path,
)

FIRST_LAYER_UNITS = 256
DEFAULT_HIDDEN_DIM = 128
DEFAULT_REG_WEIGHT = 1.0

# Bundles are serialized to every scoring task at about 0.3 MB each, so they are processed in batches of this size.
BUNDLE_BATCH_SIZE = 32


class BundleError(ValueError):
    """Raised when a bundle is missing or does not describe a valid network."""


class Release(NamedTuple):
    """Metadata for a stored bundle, without its weights. Releases sort from oldest to newest."""

    released_at: datetime
    model_id: int


@dataclass(frozen=True, eq=False)
class Bundle:
    """A two-head network on unscaled features. ``model_id`` and ``released_at`` are set once it is released."""

    encoding: Encoding
    layers: Layers
    reg_weight: float = DEFAULT_REG_WEIGHT
    feature_order: tuple[str, ...] = FEATURE_COLUMNS
    model_id: int | None = None
    released_at: datetime | None = None

    @property
    def input_dim(self) -> int:
        """The length of the feature vector."""
        return layer_widths(self.layers)[0]

    @property
    def hidden_dim(self) -> int:
        """The width of the second layer."""
        return layer_widths(self.layers)[2]

    @property
    def parameter_count(self) -> int:
        """The number of weights and biases."""
        return len(flatten(self.layers))

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Bundle":
        """Deserialize a table row, applying defaults for missing settings and validating all shapes."""
        hidden_dim = (
            DEFAULT_HIDDEN_DIM if record["hidden_dim"] is None else record["hidden_dim"]
        )
        reg_weight = (
            DEFAULT_REG_WEIGHT if record["reg_weight"] is None else record["reg_weight"]
        )
        layer_params = {
            "first layer": (record["w1"], record["b1"]),
            "second layer": (record["w2"], record["b2"]),
            "heads": (
                [record["w_prob"], record["w_days"]],
                [record["b_prob"], record["b_days"]],
            ),
        }
        if len(record["encoded_names"]) != record["input_dim"]:
            raise BundleError(
                f"model {record['model_id']}: expected {record['input_dim']} encoded names"
            )
        expected_shapes = pairwise(
            [record["input_dim"], FIRST_LAYER_UNITS, hidden_dim, 2]
        )
        for (name, (weights, bias)), (fan_in, units) in zip(
            layer_params.items(), expected_shapes
        ):
            if len(bias) != units or [len(row) for row in weights] != [fan_in] * units:
                raise BundleError(
                    f"model {record['model_id']}: expected {units} x {fan_in} weights in the {name}"
                )
        return cls(
            Encoding(tuple(record["encoded_names"])),
            [
                (np.array(weights, float), np.array(bias, float))
                for weights, bias in layer_params.values()
            ],
            reg_weight,
            tuple(record["feature_order"]),
            record["model_id"],
            record["released_at"],
        )

    def to_record(self) -> dict[str, Any]:
        """Serialize this bundle to a table row."""
        w1, b1, w2, b2, (w_prob, w_days), (b_prob, b_days) = (
            param.tolist() for layer in self.layers for param in layer
        )
        return {
            "model_id": self.model_id,
            "released_at": self.released_at,
            "feature_order": list(self.feature_order),
            "encoded_names": list(self.encoding.names),
            "input_dim": self.input_dim,
            "hidden_dim": self.hidden_dim,
            "reg_weight": self.reg_weight,
            "w1": w1,
            "b1": b1,
            "w2": w2,
            "b2": b2,
            "w_prob": w_prob,
            "b_prob": b_prob,
            "w_days": w_days,
            "b_days": b_days,
        }


def list_releases(spark: SparkSession, model_dir: str) -> list[Release]:
    """List the releases in a model directory, oldest first, without reading their weights."""
    return sorted(
        Release(*row)
        for row in read_table(spark, model_dir, BUNDLES)
        .select(*Release._fields)
        .collect()
    )


def load_releases(
    spark: SparkSession, model_dir: str, releases: Sequence[Release]
) -> list[Bundle]:
    """Load the bundles for the given releases, preserving their order."""
    if not releases:
        return []
    df = read_table(spark, model_dir, BUNDLES).filter(
        is_in("model_id", [release.model_id for release in releases])
    )
    bundles_by_id = {
        record["model_id"]: Bundle.from_record(record)
        for record in df.toArrow().to_pylist()
    }
    return [bundles_by_id[release.model_id] for release in releases]


def iter_bundle_batches(spark: SparkSession, model_dir: str) -> Iterator[list[Bundle]]:
    """Lazily load all bundles in bounded batches, oldest first. Yields at least one batch, which may be empty."""
    releases = list_releases(spark, model_dir)
    for start in range(0, max(len(releases), 1), BUNDLE_BATCH_SIZE):
        yield load_releases(
            spark, model_dir, releases[start : start + BUNDLE_BATCH_SIZE]
        )


def load_bundle(
    spark: SparkSession, model_dir: str, model_id: int | None = None
) -> Bundle:
    """Load the bundle with the given id from a model directory, defaulting to the latest release."""
    df = read_table(spark, model_dir, BUNDLES)
    if model_id is not None:
        df = df.filter(f"model_id = {model_id}")
    row = df.orderBy(F.desc("released_at"), F.desc("model_id")).first()
    if row is None:
        raise BundleError(
            f"{model_dir} holds no {'model' if model_id is None else f'model {model_id}'}"
        )
    return Bundle.from_record(row.asDict())


def export_bundle(spark: SparkSession, bundle: Bundle, model_dir: str) -> None:
    """Write a released bundle unchanged to a model directory, overwriting any existing bundles."""
    overwrite_table(_bundle_to_dataframe(spark, bundle), model_dir, BUNDLES)


def init_model_dir(spark: SparkSession, model_dir: str, source_dir: str) -> None:
    """Atomically copy the bundles table from ``source_dir`` if ``model_dir`` does not have one yet."""
    if not table_exists(spark, model_dir, BUNDLES):
        with replacing(
            spark, get_table_path(model_dir, BUNDLES), staged=True
        ) as staging_path:
            read_table(spark, source_dir, BUNDLES).write.parquet(staging_path)


def release_bundle(spark: SparkSession, bundle: Bundle, model_dir: str) -> Bundle:
    """Append a bundle to a model directory as a new release, and return the reloaded bundle.

    The new id is greater than all existing ids and the id of the release it was trained from. The bundle becomes the
    latest release, even if another has a future timestamp. It is written as a single file, so readers see it
    atomically. Reruns are idempotent: if the latest release has the same encoding and weights, nothing is appended.
    """
    path = get_table_path(model_dir, BUNDLES)
    max_id, released_at = None, datetime.now(timezone.utc).replace(tzinfo=None)
    if table_exists(spark, model_dir, BUNDLES):
        releases_df = spark.read.schema("model_id bigint").parquet(path)
        [max_id] = releases_df.selectExpr("max(model_id)").first()
    if max_id is not None:
        latest = load_bundle(spark, model_dir)
        if latest.encoding == bundle.encoding and np.array_equal(
            flatten(latest.layers), flatten(bundle.layers)
        ):
            return latest
        released_at = max(released_at, latest.released_at + timedelta(seconds=1))

    model_id = (
        max(
            (used_id for used_id in (max_id, bundle.model_id) if used_id is not None),
            default=0,
        )
        + 1
    )
    new_release_df = _bundle_to_dataframe(
        spark, replace(bundle, model_id=model_id, released_at=released_at)
    )
    new_release_df.coalesce(1).write.parquet(path, mode="append")
    return load_bundle(spark, model_dir, model_id)


def _bundle_to_dataframe(spark: SparkSession, bundle: Bundle) -> DataFrame:
    record = bundle.to_record()
    return create_small_df(
        spark, [[record[name] for name in SCHEMAS[BUNDLES]]], to_ddl(SCHEMAS[BUNDLES])
    )
