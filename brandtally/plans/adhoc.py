"""Ad hoc reports computed from raw events and impressions, for queries no stored report covers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    get,
    hour,
    isnotnull,
    size,
    to_date,
    when,
)

from brandtally.catalog import GA4, GSC
from brandtally.dates import DateRange
from brandtally.operators.accounts import filter_by_account
from brandtally.operators.search_reports import search_totals
from brandtally.operators.sessions import (
    DEFAULT_RULES,
    TOTAL_COLUMNS,
    USER_KEY,
    WebRules,
    label_events,
    label_events_by_slot,
)
from brandtally.operators.skew import (
    HotKeys,
    select_with_hot_flag,
    transform_by_key,
    top_n_rows,
)

ROW_LIMIT = 1000
PARAMETER_PREFIX = "param:"

SEARCH_DIMENSIONS = ("query", "page", "date", "device", "country", "search_appearance")
SESSION_METRICS = ("sessions", "engaged_sessions", "new_users")
WEB_METRICS = (*TOTAL_COLUMNS, "users", *SESSION_METRICS)


def search_report(
    impressions: DataFrame,
    dimensions: Sequence[str],
    dates: DateRange,
    *,
    limit: int = ROW_LIMIT,
    account_id: str | None = None,
    brand: str | None = None,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Return each site's top `limit` groups by clicks, for any combination of `SEARCH_DIMENSIONS`.

    To filter the report, pass `account_id` or a `brand` matching exactly one site in `settings`.
    """
    if unknown := [name for name in dimensions if name not in SEARCH_DIMENSIONS]:
        raise ValueError(
            f"unknown dimensions {unknown}; choose from {list(SEARCH_DIMENSIONS)}"
        )
    dimensions = list(dict.fromkeys(dimensions))
    filtered_df = filter_by_account(
        impressions, GSC.name, account_id, brand, settings
    ).filter(dates.holds())
    totals = search_totals(filtered_df, ["account_id", *dimensions])
    return _limit_per_account(totals, ["clicks", "impressions"], dimensions, limit)


def web_report(
    events: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    dates: DateRange,
    *,
    limit: int = ROW_LIMIT,
    account_id: str | None = None,
    brand: str | None = None,
    settings: DataFrame | None = None,
    rules: WebRules = DEFAULT_RULES,
    hot_users: HotKeys | None = None,
) -> DataFrame:
    """Return each account's top `limit` event groups, ranked by the first of `metrics`.

    A dimension is `date`, `hour`, an event column, or `param:<key>` for the first value of a
    parameter. Metrics come from `WEB_METRICS`; users and sessions are distinct counts over each
    group's events. Sessionization runs before the `dates` filter, so sessions are not truncated.
    To filter the report, pass `account_id` or a `brand` matching exactly one account in `settings`.
    """
    if not metrics or not set(metrics) <= set(WEB_METRICS):
        raise ValueError(
            f"choose one or more metrics from {list(WEB_METRICS)}, not {metrics}"
        )
    metrics = list(dict.fromkeys(metrics))
    dimension_names = [
        name for name in dict.fromkeys(dimensions) if name != "account_id"
    ]
    # Parameter keys can be arbitrary strings, so use positional aliases until the final rename.
    aliases = [f"_key{index}" for index in range(len(dimension_names))]

    projected_df = select_with_hot_flag(
        filter_by_account(events, GA4.name, account_id, brand, settings),
        "event_id",
        "ts",
        *USER_KEY,
        "event",
        "engagement_seconds",
        "revenue",
        *(
            _web_dimension(events, name).alias(alias)
            for name, alias in zip(dimension_names, aliases, strict=True)
        ),
    )
    totals = _web_totals(
        projected_df, ["account_id", *aliases], metrics, dates, rules, hot_users
    )
    top_rows = _limit_per_account(totals, metrics[:1], aliases, limit)
    return top_rows.withColumnsRenamed(dict(zip(aliases, dimension_names, strict=True)))


def _web_dimension(events: DataFrame, name: str) -> Column:
    time_dimensions = {"date": to_date, "hour": hour}
    if name in time_dimensions:
        return time_dimensions[name]("ts")
    if name.startswith(PARAMETER_PREFIX):
        key = name.removeprefix(PARAMETER_PREFIX)
        return get(F.filter("params", lambda parameter: parameter["key"] == key), 0)[
            "value"
        ]
    if name not in events.columns:
        choices = [*time_dimensions, *events.columns, f"{PARAMETER_PREFIX}<key>"]
        raise ValueError(f"unknown dimension {name!r}; choose from {choices}")
    return col(name)


def _web_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    dates: DateRange,
    rules: WebRules,
    hot_users: HotKeys | None,
) -> DataFrame:
    """Compute `metrics` per group, pre-aggregating by user so distinct counts reduce to sums."""
    session_no = col("session_no")
    user_agg_exprs = rules.event_totals() | {
        "users": isnotnull("user_id").cast("int"),
        "sessions": count_distinct(session_no),
        "engaged_sessions": size(collect_set(when(col("engaged"), session_no))),
        "new_users": (count_if(session_no == 1) > 0).cast("int"),
    }
    needs_sessions = any(name in SESSION_METRICS for name in metrics)

    def aggregate_by_user(sessionize: Callable, events: DataFrame) -> DataFrame:
        deduped_df = (
            sessionize(events.distinct(), rules)
            if needs_sessions
            else events.distinct()
        )
        grouped = deduped_df.filter(dates.holds_time()).groupBy(*group_cols, "user_id")
        return grouped.agg(*(user_agg_exprs[name].alias(name) for name in metrics))

    transform, hot_transform = (
        partial(aggregate_by_user, sessionize)
        for sessionize in (label_events, label_events_by_slot)
    )
    user_totals = transform_by_key(df, USER_KEY, transform, hot_transform, hot_users)
    return user_totals.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _limit_per_account(
    totals: DataFrame,
    sort_metrics: Sequence[str],
    dimensions: Sequence[str],
    limit: int,
) -> DataFrame:
    """Rank and keep each account's top `limit` rows; `truncated` flags that more may exist."""
    order = [*map(desc, sort_metrics), *map(asc_nulls_last, dimensions)]
    top_rows = top_n_rows(totals, order, limit, per=["account_id"], rank="row_no")
    is_truncated = F.max("row_no").over(Window.partitionBy("account_id")) == limit
    return top_rows.select(
        "account_id", "row_no", *totals.columns[1:], is_truncated.alias("truncated")
    )
