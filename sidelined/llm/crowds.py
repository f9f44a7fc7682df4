"""Exact verification of a crowd of similar texts, without comparing them in pairs.

A crowd's *core* is the shingles that most texts of its first block have. Every text is compared with the core alone,
which may put it into a *band* whose pairs all have the same outcome:

- A *tight* text has so much of the core, and so little else, that it links with every other tight text of its crowd,
  even if the two lack different parts of the core. Close copies are tight.
- A *loose* text has so many shingles to itself that it links with no other loose text, even if the two share all the
  rest. Texts that have only a passage or a template in common are loose.

Each test bounds the Jaccard index of two texts like the one at hand. The bound for two unlike texts lies between their
own, so it is on the same side of the threshold. That holds for any core: a poor one only leaves more texts in no band.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sidelined.functions.sql import literal
from sidelined.llm.frames import Lookup
from sidelined.llm.lsh_forest import Forest
from sidelined.operators.shaping import aggregate
from sidelined.runtime.intermediates import materialize, materialize_columns

# The band of all loose texts. A tight band is named by its smallest vertex, which is never negative.
LOOSE = -1

_SHINGLES = pa.list_(pa.int64())


def find_bands(crowds: DataFrame, forest: Forest) -> DataFrame:
    """The ``band`` of each ``vertex`` that has one, and its ``links`` with the rows of the band's other texts.

    ``crowds`` has one row per ``vertex``, with its ``text``, its ``size`` in shingles, its number of ``copies``, the
    ``grove`` that names its crowd, and its ``block`` among the crowd's ``blocks``. No task holds more than one block.
    """
    crowds = materialize_columns(crowds, "crowds")
    cores = materialize(_cores(crowds, forest))
    compared = materialize_columns(_compared(crowds, cores, forest), "compared")
    return _tight(compared, forest.threshold).union(
        _loose(compared, cores, forest.threshold)
    )


def _cores(crowds: DataFrame, forest: Forest) -> DataFrame:
    def vote(block: pa.Table) -> pa.Table:
        shingles, holders = np.unique(
            np.concatenate(_shingle_sets(block, forest)), return_counts=True
        )
        core = pa.array([shingles[2 * holders > len(block)]], _SHINGLES)
        return block.select(["grove", "blocks"]).slice(0, 1).append_column("core", core)

    first_blocks = crowds.filter("block = 0").groupBy("grove")
    return first_blocks.applyInArrow(
        vote, "grove bigint, blocks bigint, core array<bigint>"
    )


def _compared(crowds: DataFrame, cores: DataFrame, forest: Forest) -> DataFrame:
    """Each text's ``extras`` beyond the core, and what it ``surely`` shares with any that has as much of the core."""

    def compare(block: pa.Table, own_core: pa.Table) -> pa.Table:
        core = pc.list_flatten(own_core["core"]).to_numpy()
        extras = [
            np.setdiff1d(shingles, core, assume_unique=True)
            for shingles in _shingle_sets(block, forest)
        ]
        held = block["size"].to_numpy() - np.fromiter(map(len, extras), np.int64)
        kept = {name: block[name] for name in ("grove", "vertex", "copies", "size")}
        return pa.table(
            {
                **kept,
                "surely": 2 * held - len(core),
                "extras": pa.array(extras, _SHINGLES),
            }
        )

    handed_out = cores.selectExpr(
        "grove", "explode(sequence(0L, blocks - 1)) AS block", "core"
    )
    schema = "grove bigint, vertex bigint, copies bigint, size int, surely bigint, extras array<bigint>"
    return (
        crowds.groupBy("grove", "block")
        .cogroup(handed_out.groupBy("grove", "block"))
        .applyInArrow(compare, schema)
    )


def _tight(compared: DataFrame, threshold: float) -> DataFrame:
    tight = compared.filter(
        f"surely / (2L * size - surely) >= {literal(threshold)}"
    ).select("grove", "vertex", "copies")
    bands = Lookup(
        aggregate(tight, ["grove"], "min(vertex) AS band", "sum(copies) AS row_count")
    )
    return bands.join(tight).selectExpr("vertex", "band", "row_count - copies AS links")


def _loose(compared: DataFrame, cores: DataFrame, threshold: float) -> DataFrame:
    """A text has a shingle to itself if that is in no core and among the extras of no other text, of any crowd."""
    holdings = compared.selectExpr(
        "explode(extras) AS shingle", "vertex", "size"
    ).union(cores.selectExpr("explode(core)", "NULL", "NULL"))
    shingles = aggregate(
        holdings,
        ["shingle"],
        "count(*) AS holders",
        "max(vertex) AS vertex",
        "max(size) AS size",
    )
    owners = aggregate(
        shingles.filter("holders = 1 AND vertex IS NOT NULL"),
        ["vertex", "size"],
        "count(*) AS own",
    )
    loose = owners.filter(f"(size - own) / (size + own) < {literal(threshold)}")
    return loose.selectExpr("vertex", f"{LOOSE}L AS band", "0L AS links")


def _shingle_sets(block: pa.Table, forest: Forest) -> list[np.ndarray]:
    return [forest.shingles(text).view(np.int64) for text in block["text"].to_pylist()]
