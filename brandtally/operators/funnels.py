"""Funnel analysis: count users who complete steps in order, allowing other events in between.

A user's funnel path is found by scanning their events in time order. A crawler can send more events
than fit in one task, so hot users' events are first sorted globally, split into fixed-size blocks
and pruned. Whichever step the user needs next at the start of a block, the scan selects only a few
of the block's events: at most `n * (n + 1) / 2` across all starting steps, for `n` steps. Dropping
the others cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from brandtally.catalog import GA4
from brandtally.dates import DateRange
from brandtally.functions.days import seconds_between
from brandtally.functions.text import null_if_empty
from brandtally.operators.accounts import resolve_account
from brandtally.operators.sessions import USER_KEY
from brandtally.operators.skew import HotKeys, exact_median, join_lookup
from brandtally.runtime import built_once, with_columns_no_pushdown, local_table

MIN_STEPS, MAX_STEPS = 2, 10
# Hot users' events are pruned in blocks of 2^12 events, then in blocks of 2^24.
BLOCK_BITS = (12, 24)
PAGE_PARAMETER = "page_location"

STEP_COUNT_ERROR = f"a funnel needs {MIN_STEPS} to {MAX_STEPS} steps"
INVALID_STEP_ERROR = "every step needs a name and an event"


@dataclass(frozen=True)
class Step:
    """A funnel step: an event name and an optional condition on one parameter.

    The parameter must contain `param_value`, or equal it if `match_mode` is `exact`. `page` is
    shorthand for a condition on the page URL. Matching is case-sensitive.
    """

    name: str
    event: str
    page: str | None = None
    param_name: str | None = None
    param_value: str | None = None
    match_mode: str = "contains"

    def as_column(self) -> Column:
        return struct(
            *(lit(v).cast("string").alias(k) for k, v in asdict(self).items())
        )


def validate_steps(steps: Sequence[Step]) -> None:
    """Raise `ValueError` if the step count is out of range or a step lacks a name or event."""
    if not MIN_STEPS <= len(steps) <= MAX_STEPS:
        raise ValueError(f"{STEP_COUNT_ERROR}, not {len(steps)}")
    if not all(step.name and step.event for step in steps):
        raise ValueError(INVALID_STEP_ERROR)


def _step_condition(step: Column, index: Column) -> Column:
    """Convert a struct with the fields of `Step` into its `bit` and event match condition."""
    key = coalesce(
        null_if_empty(step["param_name"]), when(step["page"] != "", PAGE_PARAMETER)
    )
    expected = coalesce(step["param_value"], step["page"])
    return struct(
        F.pow(2, index).cast("int").alias("bit"),
        step["event"].alias("event"),
        when(expected.isNotNull(), key).alias("key"),
        expected.alias("wanted"),
        (step["match_mode"] == "exact").alias("exact"),
    )


def _bit_if_matched(test: Column) -> Column:
    """Return the step's bit if the current row's event satisfies the condition `test`, else 0."""

    def param_matches(parameter: Column) -> Column:
        value = parameter["value"]
        expected = test["wanted"]
        value_matches = when(test["exact"], value == expected).otherwise(
            value.contains(expected)
        )
        return (parameter["key"] == test["key"]) & value_matches

    is_match = (col("event") == test["event"]) & (
        test["key"].isNull() | exists("params", param_matches)
    )
    return when(is_match, test["bit"]).otherwise(0)


@built_once
def _step_bitmask(steps: tuple[Step, ...]) -> Column:
    conditions = (
        _step_condition(step.as_column(), lit(index))
        for index, step in enumerate(steps)
    )
    return sum(map(_bit_if_matched, conditions))


def step_hits(
    events: DataFrame, steps: Sequence[Step], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the user events that match any step, each as a `hit` struct.

    A hit holds the event's `ts`, `event_id` and `carry` columns, plus `steps`, a bitmask of the
    matched steps whose lowest bit is the first step.
    """
    validate_steps(steps)
    candidates = events.filter(
        isnotnull("user_id") & col("event").isin([s.event for s in steps])
    )
    return _as_hits(candidates, USER_KEY, _step_bitmask(tuple(steps)), carry)


def _as_hits(
    events: DataFrame, keys: Sequence[str], bits: Column, carry: Sequence[str] = ()
) -> DataFrame:
    matching = with_columns_no_pushdown(events, steps=bits).filter("steps != 0")
    return matching.select(
        *keys, struct("ts", "event_id", "steps", *carry).alias("hit")
    )


def advance_funnel(hits: Column, done: Column) -> Column:
    """Return the hits that advance a user who has completed `done` steps, one per further step."""

    def advance(path: Column, hit: Column) -> Column:
        is_next = getbit(hit["steps"], done + size(path)) == 1
        return when(is_next, concat(path, array(hit))).otherwise(path)

    return aggregate(hits, F.slice(hits, 1, 0), advance)


def user_paths(
    hits: DataFrame, hot_users: HotKeys, step_count: int = MAX_STEPS
) -> DataFrame:
    """Return the `path` of hits by which each user reached each step, ignoring duplicate hits.

    Hits are grouped by all columns other than `hit`, with one path per group. Users who never
    completed the first step are excluded.
    """
    keys = hits.drop("hit").columns
    sorted_hits = sort_array(collect_set("hit")).alias("hits")

    def prune_hits(hot_hits: DataFrame) -> DataFrame:
        block_paths = transform(
            lit(list(range(step_count))), lambda done: advance_funnel(col("hits"), done)
        )
        retained_hit = explode_outer(array_distinct(flatten(block_paths))).alias("hit")
        indexed = hot_hits.distinct().orderBy(*keys, "hit.ts", "hit.event_id")
        indexed = indexed.withColumn("place", monotonically_increasing_id())
        for bits in BLOCK_BITS:
            blocks = indexed.groupBy(*keys, shiftright("place", bits))
            indexed = blocks.agg(sorted_hits, F.min("place").alias("place"))
            indexed = indexed.select(*keys, retained_hit, "place")
        return indexed.drop("place")

    user_hits = (
        hot_users.route(hits, lambda df: df, prune_hits).groupBy(*keys).agg(sorted_hits)
    )
    paths = with_columns_no_pushdown(
        user_hits, path=advance_funnel(col("hits"), lit(0))
    )
    return paths.filter(size("path") > 0).drop("hits")


def _users_per_step(
    depths: DataFrame, keys: Sequence[str], step_count: int
) -> DataFrame:
    user_counts = array(
        *(count_if(col("depth") > index) for index in range(step_count))
    )
    return depths.groupBy(*keys).agg(user_counts.alias("reached"))


def _step_table(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the `reached` array into one row per step. The last step has no abandonments."""
    step_no = col("pos") + 1
    users = col("col")
    is_last = step_no == size("reached")
    next_step_users = coalesce(get("reached", step_no), users)

    def share_of_users(count: Column) -> Column:
        return coalesce(try_divide(count, users), lit(0.0))

    return counts.select(*keys, "reached", posexplode("reached")).select(
        *keys,
        step_no.alias("step_no"),
        users.alias("active_users"),
        when(is_last, 1.0)
        .otherwise(share_of_users(next_step_users))
        .alias("completion_rate"),
        (users - next_step_users).alias("abandonments"),
        share_of_users(users - next_step_users).alias("abandonment_rate"),
    )


def funnel(
    events: DataFrame,
    steps: Sequence[Step],
    dates: DateRange,
    *,
    account_id: str | None = None,
    brand: str | None = None,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per step for every account with events from identified users in `dates`.

    `completion_rate` is the share of a step's users who reach the next one. Pass `account_id`, or a
    `brand` that matches exactly one account in `settings`, to select a single account. Its rows are
    returned even if it has no events.
    """
    validate_steps(steps)
    filtered = events.filter(dates.holds_time() & isnotnull("user_id"))
    if account_id or brand:
        resolved_id = resolve_account(settings, GA4.name, account_id, brand)
        filtered = filtered.filter(col("account_id") == resolved_id)
        hot_users = HotKeys.of(filtered, USER_KEY)
        accounts = local_table(
            events.sparkSession, [[resolved_id]], "account_id string"
        )
    else:
        hot_users, accounts = HotKeys.with_groups(filtered, USER_KEY)
    paths = user_paths(step_hits(filtered, steps), hot_users, len(steps))
    depths = paths.select("account_id", size("path").alias("depth")).unionByName(
        accounts.withColumn("depth", lit(0))
    )
    table = _step_table(
        _users_per_step(depths, ["account_id"], len(steps)), ["account_id"]
    )
    labels = lit(
        [f"{step_no}. {step.name}" for step_no, step in enumerate(steps, start=1)]
    )
    label = element_at(labels, col("step_no")).alias("label")
    return table.select("account_id", "step_no", label, *table.columns[2:])


def account_funnel(
    events: DataFrame,
    settings: DataFrame,
    steps: Sequence[Step],
    dates: DateRange,
    account_id: str | None = None,
    brand: str | None = None,
) -> DataFrame:
    """Return the `funnel` for a single account, with its `account_label`.

    Raises `ChoiceNeeded`, listing all accounts, if the request does not resolve to exactly one.
    """
    resolved_id = resolve_account(settings, GA4.name, account_id, brand)
    account_settings = settings.filter(
        (col("source") == GA4.name) & (col("account_id") == resolved_id)
    )
    label = account_settings.agg(F.max("label")).scalar()
    return funnel(events, steps, dates, account_id=resolved_id).withColumn(
        "account_label", label
    )


def funnel_by_segment(
    events: DataFrame,
    steps: Sequence[Step],
    segment: str,
    dates: DateRange | None = None,
    hot_users: HotKeys | None = None,
) -> DataFrame:
    """Segment a funnel by a column of the first step's event, with the median time to each step."""
    filtered = events if dates is None else events.filter(dates.holds_time())
    hits = step_hits(filtered, steps, [segment])
    paths = user_paths(hits, hot_users or HotKeys.of(filtered, USER_KEY), len(steps))
    entry = col("entry")
    timings = paths.select(
        *USER_KEY, col("path")[0].alias("entry"), posexplode("path")
    ).select(
        *USER_KEY,
        entry[segment].alias(segment),
        (col("pos") + 1).alias("step_no"),
        seconds_between(entry["ts"], col("col.ts")).alias("seconds"),
    )
    medians = exact_median(
        timings, ["account_id", segment, "step_no"], "seconds", "user_id"
    )

    def aggregate_step(step_no: int) -> Column:
        is_step = col("step_no") == step_no
        return struct(
            lit(step_no).alias("step_no"),
            F.max(when(is_step, col("count")).otherwise(0)).alias("active_users"),
            F.max(when(is_step, col("median"))).alias("median_seconds"),
        )

    step_metrics = array(*(aggregate_step(index + 1) for index in range(len(steps))))
    segments = medians.groupBy("account_id", segment).agg(step_metrics.alias("steps"))
    return segments.select("account_id", segment, inline("steps"))


@dataclass(frozen=True)
class SavedFunnelResults:
    """Step metrics for valid funnels (`steps`) and rejected definitions with reasons (`refused`)."""

    steps: DataFrame
    refused: DataFrame


def run_saved_funnels(
    definitions: DataFrame, events: DataFrame, hot_users: HotKeys | None = None
) -> SavedFunnelResults:
    """Evaluate every account's saved funnel definitions in one pass over the events.

    Events are joined to funnels on account and event name, and identical definitions are
    deduplicated so that each is evaluated once.
    """
    has_invalid_step = exists(
        "steps",
        lambda step: null_if_empty(step["name"]).isNull()
        | null_if_empty(step["event"]).isNull(),
    )
    count_error = when(~size("steps").between(MIN_STEPS, MAX_STEPS), STEP_COUNT_ERROR)
    validated = definitions.withColumn(
        "reason", count_error.when(has_invalid_step, INVALID_STEP_ERROR)
    )
    rejected = validated.filter(isnotnull("reason")).select(
        "funnel_id", "account_id", "reason"
    )

    valid = validated.filter(isnull("reason")).withColumn(
        "tests", transform("steps", _step_condition)
    )
    dedup_keys = ["account_id", "date_from", "date_to", "tests"]
    deduplicated = valid.groupBy(*dedup_keys).agg(
        F.min("funnel_id").alias("definition")
    )
    by_event = deduplicated.withColumn(
        "event", explode(array_distinct("tests.event"))
    ).withColumn("tests", F.filter("tests", lambda test: test["event"] == col("event")))

    user_events = events.filter(isnotnull("user_id")).select(
        *USER_KEY, "ts", "event_id", "event", "params"
    )
    joined = join_lookup(
        user_events, by_event, ["account_id", "event"], ["event_id"], "inner"
    )
    in_range = joined.filter(to_date("ts").between(col("date_from"), col("date_to")))
    bits = aggregate("tests", lit(0), lambda acc, test: acc + _bit_if_matched(test))
    hits = _as_hits(in_range, ["definition", *USER_KEY], bits)
    paths = user_paths(hits, hot_users or HotKeys.of(user_events, USER_KEY))
    depths = paths.withColumn("depth", size("path"))
    counts = deduplicated.join(
        _users_per_step(depths, ["definition"], MAX_STEPS), "definition"
    )

    zero_counts = array_repeat(lit(0).cast("bigint"), MAX_STEPS)
    user_counts = F.slice(coalesce("reached", zero_counts), 1, size("steps"))
    per_funnel = valid.join(counts, dedup_keys, "left").select(
        "funnel_id", user_counts.alias("reached")
    )
    return SavedFunnelResults(_step_table(per_funnel, ["funnel_id"]), rejected)
