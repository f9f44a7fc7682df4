"""Data-parallel training of the two-head network.

Rows are hash-partitioned into shards of about ``steps_per_average`` batches. Each epoch processes the shards in waves:
all shards in a wave start from the same state and run Adam over their own shuffled batches, and the resulting states
are averaged, weighted by row count (McMahan et al., 2017). The number of waves roughly equals the shards per wave, so
both parallelism and the number of sequential steps scale with the data. Each epoch is one Spark job. The state is
passed between waves on the executors and is only collected at the end of the epoch.

All randomness is derived from the seed, epoch, wave and shard, so training is deterministic across task retries,
resumed runs and cluster sizes.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from sidelined.columns import KEY_COLUMNS, TARGET_COLUMN
from sidelined.functions.targets import injury_indicator
from sidelined.models import network
from sidelined.models.bundles import (
    DEFAULT_HIDDEN_DIM,
    DEFAULT_REG_WEIGHT,
    FIRST_LAYER_UNITS,
    Bundle,
)
from sidelined.models.encoding import Encoding
from sidelined.models.sharding import spread_by_key
from sidelined.operators.folding import as_matrix, fold_sequentially, fold_partitions
from sidelined.operators.moments import Moments, compute_moments
from sidelined.operators.shaping import union_all
from sidelined.runtime.concurrency import parallel_map
from sidelined.runtime.intermediates import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

_SHARD_SCHEMA = "part bigint, examples binary"
_EXAMPLE_DTYPE = "<f4"


@dataclass(frozen=True)
class NetworkSettings:
    """Training hyperparameters. ``reg_weight`` weights the log-days regression loss relative to the cross-entropy.

    Parallel tasks each run about ``steps_per_average`` steps before their results are averaged. A task holds that many
    batches in memory; with billions of rows, a value of a few hundred gives fewer, better utilized tasks.
    """

    learning_rate: float = 0.001
    reg_weight: float = DEFAULT_REG_WEIGHT
    epochs: int = 10
    batch_size: int = 1024
    dropout: float = 0.2
    hidden_dim: int = DEFAULT_HIDDEN_DIM
    steps_per_average: int = 16
    seed: int = 42

    @property
    def shard_rows(self) -> int:
        """The target number of rows per shard."""
        return self.batch_size * self.steps_per_average


@dataclass(frozen=True, eq=False)
class Shards:
    """Encoded rows, materialized once with fixed partitioning for reuse across epochs and fits.

    Each wave has one row per shard: ``part`` is the partition ID and ``examples`` is the serialized example matrix.
    """

    encoding: Encoding
    shard_rows: int
    waves: Sequence[DataFrame]
    summary: Moments

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        encoding: Encoding,
        shard_rows: int = NetworkSettings().shard_rows,
    ) -> "Shards":
        """Encode and shard labelled rows. ``shard_rows`` must match the settings used for training."""
        shard_count = math.ceil(labelled_df.count() / shard_rows)
        if not shard_count:
            raise ValueError("there are no rows to fit on")
        wave_count = math.isqrt(shard_count)
        width = len(encoding.names)
        example_expr = f"CAST(array({', '.join(encoding.expressions)}, {TARGET_COLUMN}) AS ARRAY<FLOAT>) AS example"
        df = labelled_df.selectExpr(
            *KEY_COLUMNS,
            example_expr,
            f"pmod(xxhash64({', '.join(KEY_COLUMNS)}), {wave_count}) AS wave",
        )
        if wave_count > 2:
            df = materialize_as_parquet(
                df.hint("rebalance", "wave"), "examples", partition_by="wave"
            )

        def materialize_wave(wave: int) -> DataFrame:
            sharded_df = spread_by_key(
                df.filter(f"wave = {wave}"), math.ceil(shard_count / wave_count)
            )
            return materialize(sharded_df.select("example"))

        waves = parallel_map(
            labelled_df.sparkSession, materialize_wave, range(wave_count)
        )
        inputs = [f"example[{index}]" for index in range(width)]
        target = f"example[{width}]"
        moments = compute_moments(
            union_all(waves),
            [*inputs, injury_indicator(target), f"greatest({target}, 0D)"],
        )
        serialized_waves = (
            wave.mapInArrow(partial(_serialize_shard, width=width + 1), _SHARD_SCHEMA)
            for wave in waves
        )
        return cls(
            encoding,
            shard_rows,
            parallel_map(labelled_df.sparkSession, materialize, serialized_waves),
            moments,
        )

    @property
    def row_count(self) -> int:
        """The total number of rows across all shards."""
        return self.summary.rows

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and standard deviation. Constant features get a standard deviation of 1."""
        width = len(self.encoding.names)
        return self.summary.mean[:width], np.nan_to_num(
            self.summary.deviation[:width], nan=1.0
        )

    def base_rates(self) -> np.ndarray:
        """Return each head's baseline prediction: the log-odds of an absence and the mean log-days of injured rows."""
        injured_count, total_log_days = self.summary.mean[-2:] * self.row_count
        return np.array(
            [
                math.log((injured_count + 1) / (self.row_count - injured_count + 1)),
                total_log_days / max(injured_count, 1),
            ]
        )


class EpochReport(NamedTuple):
    """The row count and mean batch loss of one epoch."""

    epoch: int
    rows_seen: int
    mean_loss: float


EPOCH_REPORT_SCHEMA = "epoch int, rows_seen bigint, mean_loss double"


@dataclass(frozen=True, eq=False)
class TrainingState:
    """The state needed to resume training after the epochs in ``history``.

    The network is trained on inputs standardized by ``centre`` and ``scale``. ``optimizer`` holds its flattened
    parameters and Adam's two moment estimates after ``steps`` steps.
    """

    settings: NetworkSettings
    encoding: Encoding
    centre: np.ndarray
    scale: np.ndarray
    optimizer: np.ndarray
    steps: int = 0
    history: tuple[EpochReport, ...] = ()

    @classmethod
    def fresh(cls, shards: Shards, settings: NetworkSettings) -> "TrainingState":
        """Initialize seeded random weights. Head biases start at the base rates so no steps are spent learning them."""
        widths = (len(shards.encoding.names), FIRST_LAYER_UNITS, settings.hidden_dim, 2)
        *hidden_layers, (head_weights, _) = network.init_layers(
            widths, np.random.default_rng(settings.seed)
        )
        return cls._starting_at(
            [*hidden_layers, (head_weights, shards.base_rates())], shards, settings
        )

    @classmethod
    def from_bundle(
        cls, bundle: Bundle, shards: Shards, settings: NetworkSettings
    ) -> "TrainingState":
        """Warm-start from the weights, layer sizes and loss weight of an existing network."""
        if bundle.encoding != shards.encoding:
            raise ValueError("the rows must be encoded as the bundle expects")
        mean, std = shards.scaling()
        settings = replace(
            settings, reg_weight=bundle.reg_weight, hidden_dim=bundle.hidden_dim
        )
        return cls._starting_at(
            network.fuse_input_scaling(bundle.layers, std, mean), shards, settings
        )

    @classmethod
    def _starting_at(
        cls, layers: network.Layers, shards: Shards, settings: NetworkSettings
    ) -> "TrainingState":
        parameters = network.flatten(layers).astype(np.float32)
        optimizer_state = np.stack(
            [parameters, np.zeros_like(parameters), np.zeros_like(parameters)]
        )
        return cls(settings, shards.encoding, *shards.scaling(), optimizer_state)

    @property
    def epoch(self) -> int:
        """The number of completed epochs."""
        return len(self.history)

    @property
    def widths(self) -> tuple[int, ...]:
        """The input width followed by the number of units in each layer."""
        return len(self.encoding.names), FIRST_LAYER_UNITS, self.settings.hidden_dim, 2

    def bundle(self) -> Bundle:
        """Export the network for unscaled inputs, rounded to storage precision so saving preserves its predictions."""
        trained_layers = network.unflatten(self.optimizer[0].astype(float), self.widths)
        fused_params = network.flatten(
            network.fuse_input_scaling(
                trained_layers, 1 / self.scale, -self.centre / self.scale
            )
        )
        layers = network.unflatten(
            fused_params.astype(np.float32).astype(float), self.widths
        )
        return Bundle(self.encoding, layers, self.settings.reg_weight)


class _EpochProgress(NamedTuple):
    """Mid-epoch training state, with running totals of rows, batches and loss over the completed waves."""

    state: TrainingState
    rows: int = 0
    batches: int = 0
    loss: float = 0.0


class _ShardTotals(NamedTuple):
    """Aggregated shard results. ``steps`` and ``factor * optimizer`` are sums weighted by each shard's row count."""

    rows: int
    batches: int
    loss: float
    steps: int
    factor: int
    optimizer: np.ndarray


def fit_network(shards: Shards, settings: NetworkSettings) -> TrainingState:
    """Train a network from scratch for the configured number of epochs."""
    state = TrainingState.fresh(shards, settings)
    while state.epoch < settings.epochs:
        state = run_epoch(shards, state)
    return state


def run_epoch(shards: Shards, state: TrainingState) -> TrainingState:
    """Train on every row once and log the mean batch loss."""
    if (shards.encoding, shards.shard_rows) != (
        state.encoding,
        state.settings.shard_rows,
    ):
        raise ValueError("the rows must be encoded and sharded as the training expects")
    wave_order = (
        np.random.default_rng([state.settings.seed, state.epoch + 1])
        .permutation(len(shards.waves))
        .tolist()
    )
    initial = _EpochProgress(state)
    if len(wave_order) == 1:
        # A single wave has at most three shards and no next wave to pass state to, so it needs no shuffle.
        final = _average_wave_states(
            initial,
            fold_partitions(
                shards.waves[0],
                partial(_train_single_wave, initial),
                _merge_shard_totals,
            ),
        )
    else:
        stages = [
            (shards.waves[wave], partial(_train_shard, wave=wave))
            for wave in wave_order
        ]
        final = fold_sequentially(
            stages, initial, _merge_shard_totals, _average_wave_states
        )
    report = EpochReport(state.epoch + 1, final.rows, final.loss / final.batches)
    log.info("epoch %d: %d rows, mean loss %.4f", *report)
    return replace(final.state, history=(*state.history, report))


def _serialize_shard(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    if blocks := [as_matrix(batch["example"], width) for batch in batches]:
        examples = np.concatenate(blocks, dtype=_EXAMPLE_DTYPE).tobytes()
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "examples": [examples]}
        )


def _train_single_wave(
    progress: _EpochProgress, batches: Iterator[pa.RecordBatch], _: int
) -> _ShardTotals | None:
    shards = [Row(**shard) for batch in batches for shard in batch.to_pylist()]
    return _train_shard(progress, *shards, wave=0) if shards else None


def _train_shard(progress: _EpochProgress, shard: Row, wave: int) -> _ShardTotals:
    """Shuffle a shard's examples and run one Adam step per batch."""
    state = progress.state
    examples = np.frombuffer(shard.examples, _EXAMPLE_DTYPE).reshape(
        -1, len(state.centre) + 1
    )
    inputs = ((examples[:, :-1] - state.centre) / state.scale).astype(np.float32)
    target = examples[:, -1]

    settings = state.settings
    optimizer_state = state.optimizer.copy()
    layers = network.unflatten(optimizer_state[0], state.widths)
    rng = np.random.default_rng(
        [settings.seed, state.epoch + 1, wave + 1, shard.part + 1]
    )
    indices = rng.permutation(len(examples))
    losses = []
    for batch in np.split(
        indices, range(settings.batch_size, len(indices), settings.batch_size)
    ):
        loss, gradient = network.loss_and_gradient(
            layers,
            inputs[batch],
            target[batch],
            settings.reg_weight,
            settings.dropout,
            rng,
        )
        losses.append(loss)
        # Scale the gradient so rows in the shard's final partial batch are not overweighted.
        scaled_gradient = gradient * (len(batch) / settings.batch_size)
        network.adam_step(
            optimizer_state,
            scaled_gradient,
            state.steps + len(losses),
            settings.learning_rate,
        )
    return _ShardTotals(
        len(indices),
        len(losses),
        sum(losses),
        len(losses) * len(indices),
        len(indices),
        optimizer_state,
    )


def _merge_shard_totals(results: Sequence[_ShardTotals]) -> _ShardTotals:
    *counters, _, _ = zip(*results)
    return _ShardTotals(
        *map(sum, counters),
        1,
        sum(totals.optimizer.astype(float) * totals.factor for totals in results),
    )


def _average_wave_states(
    progress: _EpochProgress, wave: _ShardTotals
) -> _EpochProgress:
    """Update the epoch progress with the average of a wave's shard states, weighted by row count."""
    optimizer_state = (wave.optimizer.astype(float) * wave.factor / wave.rows).astype(
        np.float32
    )
    state = replace(
        progress.state,
        optimizer=optimizer_state,
        steps=progress.state.steps + round(wave.steps / wave.rows),
    )
    return _EpochProgress(
        state,
        progress.rows + wave.rows,
        progress.batches + wave.batches,
        progress.loss + wave.loss,
    )
