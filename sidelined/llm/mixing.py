"""Mix sources to target weights with entropy balancing, using only DataFrame operations.

Among all ways to upsample and downsample documents so that each source meets its target word count, entropy balancing
picks the one with the lowest KL divergence from using every document once. With a cap on copies, the sampling rates are

    rate = min(max_copies, exp(tilt * size))

with one Lagrange multiplier ``tilt`` per source. The multipliers minimize the convex dual, whose gradient is a source's
expected word count minus its target. Sources are disjoint, so the Hessian is diagonal and a single aggregation computes
a Newton step for all of them. Pareto sampling then rounds the rates to integer copy counts, stopping at the target.

Texts are not shuffled as long as the lookup tables are small enough to broadcast. The only rows ever sorted are the
duplicates of a single document, when only some of them are needed to meet a target.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidelined.functions.sql import (
    array_literal,
    case_when,
    literal,
    map_lookup,
    over_clause,
)
from sidelined.llm.frames import LookupTable, unique_column_name
from sidelined.operators.joins import lookup_join_with_size
from sidelined.operators.ranking import with_running_total
from sidelined.operators.shaping import aggregate, get_latest_per_key
from sidelined.runtime.intermediates import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Either a mapping of source name to weight (None for the null source; unlisted sources get 0), or a sequence of weights
# assigned round-robin to the sources, in code point order with the null source last.
Weights = Mapping[str | None, float] | Sequence[float]

# Histogram bins per pass of the cutoff search. Each pass narrows a source's range by this factor.
_NUM_BINS = 4096


@dataclass(frozen=True)
class MixSettings:
    """Mixing settings: the output budget as a multiple of the total word count, and the maximum copies per document.

    Newton's method stops once every source's relative error is within ``tolerance``, or after ``max_steps``.
    Rounding compensates for the residual error.
    """

    budget: float = 1.5
    max_copies: int = 2
    tolerance: float = 1e-5
    max_steps: int = 60
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def with_copy_counts(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each row go into the mix. Requires ``doc_id``, ``source`` and ``text`` columns.

    Adds ``size`` (word count by default), the per-source ``source_size`` and ``target``, the expected copy count
    ``rate`` and the integer ``copies``. Targets are capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources by weight. A source misses its target by at most half of one document's size.

    A null source is treated as its own source. Null or empty texts have size 0 and get no copies. Rows with the same id
    (including null), source and size are rounded the same way, unless only some are needed to meet the target. The
    result is independent of row order and partitioning. Empty input gives empty output.
    """
    sized_df = docs.withColumn(
        "size",
        word_count() if size is None else F.coalesce(size, F.lit(0)).cast("bigint"),
    )
    source_key = F.expr("coalesce(concat('0', source), '1')")
    draw = f"((shiftrightunsigned(xxhash64(doc_id, source, size, {settings.seed}), 12) + 0.5D) / {2.0**52}D)"

    keyed_df = sized_df.select(
        source_key.alias("source_key"), "size", F.expr(draw).alias("draw")
    )
    sampling_units = materialize(
        aggregate(keyed_df, keyed_df.columns, "sum(size) AS words")
    )
    words_by_size = materialize(
        aggregate(sampling_units, ["source_key", "size"], "sum(words) AS words")
    )
    sources, num_sources = _build_source_weights(words_by_size, weights)
    tilts = _solve_tilts(
        words_by_size.filter("size > 0"),
        _with_target_sizes(sources, settings),
        num_sources,
        settings,
    )

    rate = _sampling_rate("tilt", settings)
    rates_df = lookup_join_with_size(
        sampling_units.filter("size > 0"), tilts, num_sources, "source_key"
    ).selectExpr(
        *sampling_units.columns,
        "target",
        f"floor({rate}) AS whole",
        f"{_pareto_priority(rate, 'draw')} AS priority",
    )
    plans = LookupTable(
        tilts.join(
            _compute_rounding_cutoffs(rates_df, num_sources), "source_key", "left"
        )
    )

    joined_df, plan_col = plans.attach(sized_df, source_key)
    row_number_col = unique_column_name(joined_df, "place")
    is_filler = f"{draw} <=> {plan_col}.filler"
    numbered_df = joined_df.withColumn(row_number_col, F.lit(0))
    if not plans.table.filter("divided").isEmpty():
        is_split = F.expr(f"{is_filler} AND {plan_col}.divided")
        numbered_df = numbered_df.filter(~is_split).union(
            _with_source_row_number(
                joined_df.filter(is_split), source_key, row_number_col
            )
        )

    rate = _sampling_rate(f"{plan_col}.tilt", settings)
    round_up = f"{_pareto_priority(rate, draw)} < {plan_col}.cutoff OR ({is_filler} AND {row_number_col} < {plan_col}.filler_rows)"
    new_columns = {
        "source_size": f"{plan_col}.source_size",
        "target": f"{plan_col}.target",
        "rate": rate,
        "copies": f"int(floor({rate})) + if({round_up}, 1, 0)",
    }
    return numbered_df.withColumns(
        {name: F.expr(expr) for name, expr in new_columns.items()}
    ).drop(plan_col, row_number_col)


def mix_corpus(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as many times as ``with_copy_counts`` specifies."""
    row_col = unique_column_name(docs, "row")
    wrapped_df = docs.select("doc_id", "source", F.struct("*").alias(row_col))
    counts_df = with_copy_counts(
        wrapped_df, weights, settings, word_count(f"{row_col}.text")
    )
    return counts_df.selectExpr(row_col, "explode(array_repeat(0, copies))").select(
        f"{row_col}.*"
    )


def _sampling_rate(tilt: str, settings: MixSettings) -> str:
    return f"if(size > 0, least({settings.max_copies}D, exp({tilt} * size)), 0D)"


def _pareto_priority(rate: str, draw: str) -> str:
    """Build SQL for the log odds ratio of the draw to the rate's fraction. Lowest rounds up first; null for integer rates."""
    fraction = f"({rate} - floor({rate}))"
    return f"(ln({draw}) - ln(1 - {draw}) - ln({fraction}) + ln(1 - {fraction}))"


def _build_source_weights(
    words_by_size: DataFrame, weights: Weights
) -> tuple[DataFrame, int]:
    weight_values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not weight_values or not all(0 <= weight < math.inf for weight in weight_values):
        raise ValueError("a mix needs weights that are finite and not negative")
    agg_exprs = [
        "sum(words) AS source_size",
        "min(nullif(size, 0)) AS least",
        "max(nullif(size, 0)) AS most",
    ]
    sources = aggregate(words_by_size, ["source_key"], *agg_exprs)
    if isinstance(weights, Mapping):
        keys = ["1" if name is None else f"0{name}" for name in weights]
        weight = (
            f"coalesce({map_lookup('source_key', dict(zip(keys, weight_values)))}, 0D)"
        )
    else:
        sources = with_running_total(
            sources.selectExpr("*", "1L AS row_count", "0 AS mix"),
            "source_key",
            ["mix"],
        )
        weight = (
            f"{array_literal(weight_values)}[int(rows_before % {len(weight_values)})]"
        )
    return materialize_and_count(
        sources.selectExpr(
            "source_key", "source_size", "least", "most", f"{weight} AS weight"
        )
    )


def _with_target_sizes(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    max_size = f"{settings.max_copies}D * source_size"
    level = 0.0
    while True:
        is_capped = f"{literal(level)} * weight >= {max_size}"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, source_size, 0))",
            f"sum(if({is_capped}, 0, cast(weight AS decimal(38, 18))))",
        ).first()
        next_level = (
            (settings.budget * total_words - settings.max_copies * capped_words)
            / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.selectExpr(
                "*", f"least({max_size}, {literal(level)} * weight) AS target"
            )
        level = next_level


def _solve_tilts(
    words_by_size: DataFrame,
    sources: DataFrame,
    num_sources: int,
    settings: MixSettings,
) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method, using its word totals per distinct document size.

    The rate cap makes the gradient non-smooth, so a step that leaves the root's bracket falls back to bisection. The
    initial bounds are the tilts that give the shortest and the longest document the mean rate.
    """
    is_capped = f"target >= {settings.max_copies}D * source_size"
    log_ratio = case_when(
        [("target = 0", literal(-math.inf)), (is_capped, literal(math.inf))],
        "ln(target / source_size)",
    )
    bounds = f"{log_ratio} / least, {log_ratio} / most"
    midpoint = "signum(low) * sqrt(low * high)"
    source_cols = ["source_key", "source_size", "target"]
    state = sources.selectExpr(
        *source_cols, f"least({bounds}) AS low", f"greatest({bounds}) AS high"
    )
    state = state.selectExpr("*", f"{midpoint} AS tilt")

    rate = _sampling_rate("tilt", settings)
    for _ in range(settings.max_steps):
        # Decimal sums are exact, which makes each step independent of row order.
        dual_df = aggregate(
            lookup_join_with_size(words_by_size, state, num_sources, "source_key"),
            state.columns,
            f"double(sum(cast(words * {rate} AS decimal(38, 9)))) - target AS gradient",
            f"double(sum(cast(if({rate} < {settings.max_copies}, {rate} * words * size, 0) AS decimal(38, 9))))"
            " AS curvature",
        )
        step_df = dual_df.selectExpr(
            *source_cols,
            "tilt",
            "if(gradient < 0, tilt, low) AS low",
            "if(gradient > 0, tilt, high) AS high",
            "tilt - try_divide(gradient, curvature) AS newton",
            f"abs(gradient) <= {literal(settings.tolerance)} * greatest(target, 1) AS done",
        )
        tilt = case_when(
            [("done", "tilt"), ("newton > low AND newton < high", "newton")], midpoint
        )
        state, converged = _materialize_state(
            step_df.selectExpr(*source_cols, "low", "high", f"{tilt} AS tilt", "done")
        )
        if converged:
            break
    empty_sources = sources.filter("source_size = 0").selectExpr(
        *source_cols, "0D AS tilt"
    )
    return state.select(*source_cols, "tilt").unionByName(empty_sources)


def _compute_rounding_cutoffs(rates_df: DataFrame, num_sources: int) -> DataFrame:
    """Determine which documents to round up per source: those with a priority below ``cutoff``, plus the ``filler``.

    The cutoff is the highest priority that does not overshoot the target, found by refining histograms until one value
    remains. The filler is the random draw of the remaining document that best covers the shortfall, if any reduces it.
    ``filler_rows`` is how many of its duplicates to round up, and ``divided`` is true if that is only some of them.
    """
    agg_exprs = [
        "greatest(target - sum(words * whole), 0) AS owed",
        "min(priority) AS low",
        "max(priority) AS high",
    ]
    state = materialize(
        aggregate(rates_df, ["source_key", "target"], *agg_exprs).drop("target")
    )
    converged = False
    candidates = rates_df.filter("priority IS NOT NULL").select(
        "source_key", "draw", "size", "words", "priority"
    )
    while not converged:
        in_range_df = lookup_join_with_size(
            candidates, state, num_sources, "source_key"
        ).filter("priority BETWEEN low AND high")
        group_keys = [
            "source_key",
            "owed",
            f"floor({_NUM_BINS} * try_divide(priority - low, high - low))",
        ]
        bins = aggregate(
            in_range_df,
            group_keys,
            "sum(words) AS words",
            "min(priority) AS low",
            "max(priority) AS high",
        )
        shortfall = (
            f"owed - (sum(words) {over_clause(['source_key'], 'low')} - words) AS owed"
        )
        eligible_bins = bins.selectExpr(
            "source_key", shortfall, "low", "high", "low = high AS done"
        ).filter("owed >= 0")
        state, converged = _materialize_state(
            get_latest_per_key(eligible_bins, "source_key", ["low"])
        )

    remaining_df = lookup_join_with_size(
        candidates, state, num_sources, "source_key"
    ).filter("priority >= low")
    fillers_df = remaining_df.selectExpr(
        "*", "least(ceil(owed / size - 0.5D), words DIV size) AS filler_rows"
    )
    filler_struct = (
        "struct(draw AS filler, filler_rows, filler_rows * size < words AS divided)"
    )
    best_filler = f"min_by({filler_struct}, struct(abs(filler_rows * size - owed), priority, draw)) FILTER (WHERE filler_rows > 0)"
    cutoffs_df = aggregate(
        fillers_df, ["source_key"], "min(low) AS cutoff", f"{best_filler} AS best"
    )
    return cutoffs_df.select("source_key", "cutoff", "best.*")


def _with_source_row_number(
    df: DataFrame, source_key: Column, output_col: str
) -> DataFrame:
    """Add a 0-based row number per source using a distributed sort on row hashes. Only identical rows can swap order."""
    wrapped_df = df.select(
        source_key.alias("source_key"), F.struct("*").alias("original")
    )
    materialized_df = materialize(
        wrapped_df.withColumn("serial", F.monotonically_increasing_id())
    )
    keys_df = materialized_df.selectExpr(
        "source_key",
        "struct(xxhash64(string(original)), serial) AS sort_key",
        "1L AS row_count",
    )
    row_numbers = LookupTable(
        with_running_total(keys_df, "sort_key", ["source_key"]).select(
            "sort_key.serial", "rows_before"
        )
    )
    return row_numbers.join(materialized_df).select(
        "original.*", F.col("rows_before").alias(output_col)
    )


def _materialize_state(state: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the per-source iteration state and report whether every source is ``done``."""
    materialized_df, metrics = materialize_with_metrics(
        state, materialize, ["count_if(NOT done) AS pending"]
    )
    return materialized_df.drop("done"), not metrics["pending"]
