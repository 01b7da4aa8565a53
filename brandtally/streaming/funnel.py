"""Track per-user funnel progress over a stream of out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from brandtally.functions.days import trunc_to_week
from brandtally.operators.funnels import (
    Step,
    step_hits,
    user_paths,
    validate_steps,
    advance_funnel,
)
from brandtally.operators.sessions import USER_KEY
from brandtally.operators.skew import HotKeys
from brandtally.runtime import checkpoint, union_by_name, stage_as_parquet
from brandtally.streaming.base import StreamJob
from brandtally.streaming.state import BatchKeys, EventJournal, SegmentStore, user_key

MOST_HELD_HITS = 200

_USER_SCHEMA = "account_id string, user_id string"
_HIT_TYPES = {"ts": "timestamp_ntz", "event_id": "bigint", "steps": "int"}
_HIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _HIT_TYPES.items())


class FunnelStream(StreamJob):
    """Maintain each user's path to their furthest funnel step.

    A late event can make previously unmatched events count, so the path alone is not enough state.
    For each user, Spark's state store holds the earliest hit of the first step and up to
    `MOST_HELD_HITS` hits of later steps. Each micro-batch looks up only its own users, recomputes
    their paths and appends them to the progress table without reading that table.

    Hits of later steps are also written to a journal, as a fallback for the few users, such as
    crawlers, who exceed the state limit.
    """

    def __init__(self, spark: SparkSession, path: str, steps: Sequence[Step]):
        super().__init__(spark, path)
        validate_steps(steps)
        self._steps = steps
        self._journal = EventJournal(
            spark, f"{path}/journal", f"{_USER_SCHEMA}, {_HIT_SCHEMA}", user_key()
        )
        self._progress = _FunnelProgress(spark, f"{path}/paths")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return a state row per user in the batch, unioned with the hits to journal."""
        hits = step_hits(stream_df, self._steps)
        is_later_step = col("hit.steps") > 1
        serialized_hit = concat_ws(",", *_hit_fields())
        # The sketch is an exact set below its capacity and, unlike `collect_set`, has bounded size.
        buffered_hits = expr(
            f"approx_top_k(later, {MOST_HELD_HITS + 1}, {MOST_HELD_HITS + 1})"
        )["item"]
        user_states = (
            hits.withColumn("later", when(is_later_step, serialized_hit))
            .groupBy(*USER_KEY)
            .agg(
                F.min(when(col("hit.steps") % 2 == 1, col("hit"))).alias("entry"),
                buffered_hits.alias("held"),
                (count("later") > MOST_HELD_HITS).alias("overflowed"),
            )
        )
        state_hits = array_append(
            transform(array_compact("held"), _parse_hit), col("entry")
        )
        path = advance_funnel(sort_array(array_distinct(state_hits)), lit(0)).alias(
            "path"
        )
        entered_users = user_states.filter(isnotnull("entry")).select(
            *USER_KEY, "entry", "overflowed", path
        )
        return union_by_name(entered_users, hits.filter(is_later_step))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so materialize it exactly once.
        staged_df = stage_as_parquet(batch_df, "funnel-batch")
        if self._progress.has_applied(batch_id):
            return
        new_hits = self._journal.admit(
            staged_df.filter(isnotnull("hit")).select(*USER_KEY, "hit.*"), batch_id
        )
        paths = staged_df.filter("NOT overflowed").select(*USER_KEY, "path")
        overflow_users = staged_df.filter("overflowed").select(
            *USER_KEY, "entry", user_key().alias("key")
        )
        if not overflow_users.isEmpty():
            paths = paths.unionByName(
                self._from_journal(overflow_users, new_hits, batch_id)
            )
        self._progress.put(paths, batch_id)

    def read(self) -> DataFrame:
        return self._progress.read().select(
            *USER_KEY,
            size("path").alias("steps_reached"),
            element_at("path", 1)["ts"].alias("entered_at"),
            element_at("path", -1)["ts"].alias("reached_at"),
        )

    def _from_journal(
        self, users: DataFrame, new_hits: DataFrame, batch_id: int
    ) -> DataFrame:
        """Recompute the users' stored paths, replaying from the week of their earliest new hit."""
        keys = BatchKeys(users)
        stored_paths = checkpoint(
            users.join(self._progress.read(keys), list(USER_KEY), "left")
        )
        new_entries = stored_paths.filter("NOT entry <=> path[0]").select(
            *USER_KEY, "entry.*"
        )
        pending_hits = union_by_name(
            new_entries, keys.select(new_hits).select(*USER_KEY, *_HIT_TYPES)
        )
        (first_week,) = pending_hits.agg(F.min(trunc_to_week("ts"))).first()
        if first_week is None:
            return stored_paths.select(*USER_KEY, "path")

        recent_hits = union_by_name(
            pending_hits, self._journal.before(batch_id, first_week, keys)
        )
        path_hits = stored_paths.select(*USER_KEY, explode("path").alias("hit"))
        hits = recent_hits.select(
            *USER_KEY, struct(*_HIT_TYPES).alias("hit")
        ).unionByName(path_hits)
        paths = user_paths(hits, HotKeys.of(recent_hits, USER_KEY), len(self._steps))
        return paths.join(users, list(USER_KEY), "left_semi")


class _FunnelProgress(SegmentStore):
    """Store each user's latest `path`, versioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_USER_SCHEMA}, path array<struct<{_HIT_SCHEMA}>>, batch_id bigint, key bigint"
        super().__init__(spark, path, schema, ["key"])

    def put(self, paths: DataFrame, batch_id: int) -> None:
        metadata_cols = {
            "batch_id": expr(f"{batch_id}L"),
            "key": user_key(),
            "part": lit("all"),
        }
        self._append(paths.withColumns(metadata_cols), batch_id)

    def read(self, users: BatchKeys | None = None) -> DataFrame:
        return self._current(keys=users).select(*USER_KEY, "path")

    def _combine(self, rows: DataFrame) -> DataFrame:
        agg_exprs = max_by("path", "batch_id").alias("path"), F.max("batch_id").alias(
            "batch_id"
        )
        return rows.groupBy(*self._order, *USER_KEY).agg(*agg_exprs)


def _hit_fields() -> list[Column]:
    return [col("hit")[name].cast("string") for name in _HIT_TYPES]


def _parse_hit(text: Column) -> Column:
    fields = enumerate(_HIT_TYPES.items())
    return struct(
        *(split(text, ",")[i].cast(dtype).alias(name) for i, (name, dtype) in fields)
    )
