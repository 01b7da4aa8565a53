"""Stage validated rows so they are parsed once and counted during the write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from brandtally.facts import FACT_COLUMNS
from brandtally.functions.aggregates import total
from brandtally.runtime import SMALL_PARTITION_CONF, default_settings, stage_as_parquet
from brandtally.storage.quarantine import QUARANTINE_COLUMNS

LOADED_COLUMNS = tuple(dict.fromkeys((*FACT_COLUMNS, *QUARANTINE_COLUMNS)))


@dataclass(frozen=True)
class StagedRows:
    """Validated rows staged in the shared folder, with counts and an `example` reject reason.

    Staging ensures that the counts, the quarantine and the fact table all reflect the same rows,
    and lets each consumer read only the columns it needs.
    """

    checked: DataFrame
    accepted: int
    rejected: int
    example: str | None

    @classmethod
    def write(
        cls,
        checked: DataFrame,
        columns: Sequence[str] = LOADED_COLUMNS,
        counting: Column | bool = True,
    ) -> StagedRows:
        """Stage `columns` and, in the same job, count the rows matching the `counting` predicate."""
        observation = Observation()
        observed_df = checked.select(*columns).observe(
            observation, *_validation_aggregates(lit(counting))
        )
        # Use small partitions: raw input compresses well in a shuffle and is expensive to parse.
        with default_settings(checked.sparkSession, SMALL_PARTITION_CONF):
            return cls(stage_as_parquet(observed_df, "load"), **observation.get)

    @classmethod
    def among(
        cls, subset_df: DataFrame, keys: Sequence[str]
    ) -> tuple[StagedRows, DataFrame]:
        """Count a subset of already staged rows, overall and grouped by `keys`, in one scan."""
        observation = Observation()
        counts_df = subset_df.groupBy(*keys).agg(*_validation_aggregates(lit(True)))
        totals = (total(name).alias(name) for name in ("accepted", "rejected"))
        observed_df = counts_df.observe(
            observation, *totals, F.min("example").alias("example")
        )
        staged_counts_df = stage_as_parquet(observed_df, "counts")
        return cls(subset_df, **observation.get), staged_counts_df


def _validation_aggregates(counting: Column) -> list[Column]:
    reason = when(counting, col("reject_reason"))
    return [
        count(when(counting & reason.isNull(), 1)).alias("accepted"),
        count(reason).alias("rejected"),
        F.min(reason).alias("example"),
    ]
