"""Resample a corpus to target mixture weights using iterative proportional fitting (raking).

Targets are specified per dimension, such as source, language and topic, but the dimensions are
correlated. Tokens are summed per cell, a combination of one value from each dimension. Raking then
scales the cells' sampling rates to each dimension's targets in turn until they converge.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    max_by,
    octet_length,
    regexp_count,
    struct,
    try_divide,
)

from brandtally.functions import aggregates
from brandtally.llm.frames import document_identity, quoted, uniform
from brandtally.operators.skew import join_lookup
from brandtally.runtime import checkpoint, local_table, union_by_name, stage_as_parquet

CELLS_IN_ONE_TASK = 100_000
SWEEPS_PER_CHECK = 4
# Cap the scale factor so it cannot grow without bound when a cell's target is unreachable.
MAX_SCALE_FACTOR = 1e6
TARGET_TOLERANCE = 0.01

_VALUE_TYPE = "struct<dimension: string, value: string, target: double>"


class TargetMissed(UserWarning):
    """The fitted sampling rates miss the target share for at least one dimension value."""


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to `tokens ** power`: 1 preserves the mixture, 0 is uniform."""

    power: float


@dataclass(frozen=True)
class Mixture:
    """Sampling config: `targets` by column name, and a `budget` as a multiple of corpus tokens.

    Each target is a `TemperatureTarget` or a mapping of values to weights. Listed values split
    their combined tokens in proportion to their weights; unlisted values keep their current share.
    No document is sampled more than `max_rate` times on average, even if that leaves a value short
    of its target. When targets conflict, the last dimension is matched most closely.
    """

    targets: Mapping[str, TemperatureTarget | Mapping[str, float]]
    budget: float = 0.5
    max_rate: float = 1.0

    def __post_init__(self):
        if not self.targets or min(self.budget, self.max_rate) <= 0:
            raise ValueError(
                "a mixture needs targets, and a positive budget and max_rate"
            )
        weighted_targets = (
            target
            for target in self.targets.values()
            if not isinstance(target, TemperatureTarget)
        )
        if any(min(target.values(), default=-1) < 0 for target in weighted_targets):
            raise ValueError(
                "a target needs at least one weight, and none may be negative"
            )


def word_count(text: Column) -> Column:
    """Count whitespace-separated words as a tokenizer-free token estimate. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def estimated_tokens(text: Column, bytes_per_token: float = 3.0) -> Column:
    """Estimate tokens from UTF-8 length, which tracks subword tokens better than a word count."""
    return coalesce(ceil(octet_length(text) / bytes_per_token), lit(0))


def mix_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Sample `docs`, emitting each row unchanged as many times as `assign_sample_counts` specifies.

    Text does not affect the rate, so null, empty and very long texts are sampled at their cell's
    rate. Extra columns are preserved regardless of name. Empty input produces an empty sample.
    """
    sample_counts = _draw_sample_counts(docs, rates, seed)
    return sample_counts.select(inline(array_repeat("row", col("copies"))))


def assign_sample_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add or replace each row's cell sampling `rate` and its number of sampled `copies`.

    `rates` is the output of `fit_rates`; cells missing from it get rate 0. Sampling hashes `doc_id`
    with the seed, so it is deterministic across retries and rows with the same ID get the same
    random draw. Rows with a null ID are hashed by content.
    """
    return _draw_sample_counts(docs.drop("rate", "copies"), rates, seed).select(
        "row.*", "rate", "copies"
    )


def fit_rates(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
    strict: bool = False,
) -> DataFrame:
    """Fit a sampling `rate` per `cell` (a struct of dimensions) and return it with its `tokens`.

    All rows are counted, including duplicates. Null is a regular dimension value, and null or
    negative `tokens` count as 0. Raking stops when a sweep reallocates less than a `tolerance`
    fraction of all tokens, or after `max_sweeps`. If `mixture_report` would then show an unmet
    target, due to insufficient tokens, conflicting targets or too few sweeps, `TargetMissed` is
    issued as a warning, or raised if `strict`. Empty input produces no cells and no unmet targets.
    """
    dimensions = list(mixture.targets)
    token_sum = F.sum(greatest(tokens.cast("double"), lit(0.0))).alias("tokens")
    cells = checkpoint(docs.groupBy(_cell_key(dimensions)).agg(token_sum))
    cell_count, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    marginals = _Marginals(in_one_task=cell_count <= CELLS_IN_ONE_TASK)
    cells = _with_targets(
        cells.withColumn("factor", lit(1.0) * mixture.budget), mixture, marginals
    )

    rate = least("factor", lit(float(mixture.max_rate)))
    for sweep in range(1, max_sweeps + 1):
        cells = cells.withColumn("rate_before", rate)
        for n, dimension in enumerate(dimensions):
            correction = coalesce(try_divide(f"wanted_{n}", "margin"), lit(1.0))
            cells = marginals.add(cells, dimension, rate * col("tokens")).withColumn(
                "factor", least(col("factor") * correction, lit(MAX_SCALE_FACTOR))
            )
        if sweep % SWEEPS_PER_CHECK == 0:
            cells = marginals.gathered(checkpoint(cells))
            token_delta = F.sum(F.abs(rate - col("rate_before")) * col("tokens"))
            if (
                not total_tokens
                or cells.agg(token_delta).first()[0] < tolerance * total_tokens
            ):
                break

    cells = cells.withColumn("rate", rate)
    if total_tokens and (
        target_error := _find_target_error(_build_report(cells, mixture))
    ):
        if strict:
            raise target_error
        warnings.warn(target_error, stacklevel=2)
    return stage_as_parquet(cells.select("cell", "tokens", "rate"), "mixing-rates")


def mixture_report(rates: DataFrame, mixture: Mixture) -> DataFrame:
    """Compare the output of `fit_rates` with the target for each `dimension` and `value`.

    Each row has the `available`, `target` and expected `achieved` token counts, the last two also
    as shares of the sample, and whether the target is `met` within `TARGET_TOLERANCE`. A value that
    has a weight but is absent from the corpus has a null `target` and is reported as unmet.
    """
    marginals = _Marginals(in_one_task=rates.count() <= CELLS_IN_ONE_TASK)
    report = stage_as_parquet(
        _build_report(_with_targets(rates, mixture, marginals), mixture), "mixture"
    )
    total_tokens, sampled_tokens = rates.agg(
        F.sum("tokens"), F.sum(col("tokens") * col("rate"))
    ).first()
    totals = {
        "target": (total_tokens or 0.0) * mixture.budget,
        "achieved": sampled_tokens or 0.0,
    }
    return report.withColumns(
        {f"{name}_share": try_divide(name, lit(totals[name])) for name in totals}
    )


def _with_targets(
    cells: DataFrame, mixture: Mixture, marginals: _Marginals
) -> DataFrame:
    """Add `wanted_<n>`, the target token count for the cell's value in the nth dimension."""
    cells = marginals.gathered(cells)
    for n, (dimension, target) in enumerate(mixture.targets.items()):
        cells = marginals.add(cells, dimension, col("tokens"))
        target_tokens = _target_tokens(cells, col("cell")[dimension], target)
        cells = cells.withColumn(f"wanted_{n}", target_tokens * mixture.budget)
    return cells


def _build_report(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Build `mixture_report` without the share columns, from cells with a `rate` and targets."""
    group_keys = ["dimension", "value"]
    dimension_targets = (
        struct(lit(dimension), col("cell")[dimension], f"wanted_{n}").cast(_VALUE_TYPE)
        for n, dimension in enumerate(mixture.targets)
    )
    weighted_values = [
        (dimension, str(value))
        for dimension, target in mixture.targets.items()
        if not isinstance(target, TemperatureTarget)
        for value in filter(target.get, target)
    ]
    weighted_values_df = local_table(
        cells.sparkSession, weighted_values, "dimension string, value string"
    )
    is_met = F.abs(col("achieved") - col("target")) <= TARGET_TOLERANCE * col("target")
    return (
        union_by_name(
            cells.select(inline(array(*dimension_targets)), "tokens", "rate"),
            weighted_values_df,
        )
        .groupBy(group_keys)
        .agg(
            aggregates.total("tokens").alias("available"),
            F.max("target").alias("target"),
            aggregates.total(col("tokens") * col("rate")).alias("achieved"),
        )
        .withColumn("met", is_met.eqNullSafe(True))
    )


def _find_target_error(report: DataFrame) -> TargetMissed | None:
    abs_error = coalesce(F.abs(col("achieved") - col("target")), lit(0.0))
    unmet_count, worst = (
        report.filter("NOT met").agg(count("*"), max_by(struct("*"), abs_error)).first()
    )
    if not unmet_count:
        return None
    target_label = "its weight" if worst.target is None else f"{worst.target:,.0f}"
    return TargetMissed(
        f"{unmet_count} value(s) miss their target; {worst.dimension} {worst.value!r} gives"
        f" {worst.achieved:,.0f} tokens instead of {target_label}, and has {worst.available:,.0f}"
    )


@dataclass(frozen=True)
class _Marginals:
    """Computes marginal sums: in one shuffle-free task for small inputs, otherwise distributed."""

    in_one_task: bool

    def gathered(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.in_one_task else cells

    def add(self, cells: DataFrame, dimension: str, measure: Column) -> DataFrame:
        """Add `margin`, the sum of `measure` over all cells with the same `dimension` value."""
        cells = cells.drop("margin").withColumn("value", struct(col("cell")[dimension]))
        if self.in_one_task:
            return cells.withColumn(
                "margin", F.sum(measure).over(Window.partitionBy("value"))
            )
        totals = stage_as_parquet(
            cells.groupBy("value").agg(F.sum(measure).alias("margin")), "margins"
        )
        return checkpoint(join_lookup(cells, totals, ["value"], ["cell"]))


def _target_tokens(
    cells: DataFrame, value: Column, target: TemperatureTarget | Mapping[str, float]
) -> Column:
    """Return a cell value's token target before budget scaling; `margin` is its current count."""
    available_tokens = col("margin")
    if isinstance(target, TemperatureTarget):
        weight = F.pow(available_tokens, float(target.power))
    else:
        weights = map_from_arrays(
            lit(list(target)), lit(list(map(float, target.values())))
        )
        weight = weights[value.cast("string")]
    # Prorate each value's weight across its cells so that it is counted only once.
    weight_sum, pooled_tokens = (
        cells.filter(weight.isNotNull())
        .agg(F.sum(weight * try_divide("tokens", available_tokens)), F.sum("tokens"))
        .first()
    )
    return coalesce(
        weight * (pooled_tokens / weight_sum if weight_sum else 0.0), available_tokens
    )


def _cell_key(dimensions: Sequence[str]) -> Column:
    return struct(
        *(quoted(name).cast("string").alias(name) for name in dimensions)
    ).alias("cell")


def _draw_sample_counts(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    cell_key = _cell_key(rates.schema["cell"].dataType.names)
    uniform_draw = uniform(*document_identity(col("row")), seed=seed)
    keyed = docs.select(struct("*").alias("row"), cell_key).withColumn(
        "draw", uniform_draw
    )
    rate = coalesce("rate", lit(0.0))
    return join_lookup(keyed, rates.select("cell", "rate"), ["cell"], ["draw"]).select(
        "row", rate.alias("rate"), ceil(rate - col("draw")).cast("int").alias("copies")
    )
