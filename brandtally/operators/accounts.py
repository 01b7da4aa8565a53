"""Account lookup, tracking and naming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_values,
    nullif,
    struct,
    to_date,
    when,
)

from brandtally.catalog import BUILT_IN, GA4, GSC, Catalog
from brandtally.choices import AmbiguousMatchError, NoMatchError
from brandtally.dates import DateRange
from brandtally.facts import ACCOUNT_KEY, filter_core_rows
from brandtally.functions.text import display_name, contains_ignore_case, null_if_empty
from brandtally.operators.skew import join_lookup
from brandtally.runtime import local_table, union_by_name

DEFAULT_LOGIN = "default"


def _matches_term(term: Column) -> Column:
    return contains_ignore_case(coalesce("label", "account_id"), term)


def search_accounts(
    settings: DataFrame, terms: Sequence[str], sources: Sequence[str]
) -> DataFrame:
    """For each term, find the tracked accounts whose label (or id, if it is null) contains it.

    An unmatched (term, source) pair yields one row with a null account. `resolved` is true when
    there is exactly one match.
    """
    terms, sources = list(dict.fromkeys(terms)), list(dict.fromkeys(sources))
    join_keys = ["term", "source"]
    matches = (
        settings.filter(col("source").isin(sources))
        .withColumn("term", explode(lit(terms)))
        .filter(_matches_term(col("term")))
        .select(*join_keys, "account_id", "label")
    )
    # Safe to broadcast: at most one row per requested (term, source) pair.
    match_counts = broadcast(
        matches.groupBy(*join_keys).agg(count("*").alias("match_count"))
    )
    requested_pairs = local_table(
        settings.sparkSession,
        [(term, source, 0) for term in terms for source in sources],
        "term string, source string, match_count bigint",
    )
    return (
        matches.join(match_counts, join_keys)
        .unionByName(
            requested_pairs.join(match_counts, join_keys, "left_anti"),
            allowMissingColumns=True,
        )
        .withColumn("resolved", col("match_count") == 1)
    )


def resolve_account(
    settings: DataFrame | None,
    source: str,
    account_id: str | None = None,
    brand: str | None = None,
) -> str:
    """Return `account_id` if given, otherwise the id of the single account matching `brand`.

    Raises `AmbiguousMatchError` with the matches, or `NoMatchError` with all tracked accounts of
    the source.
    """
    if account_id:
        return account_id
    if settings is None:
        raise ValueError("looking up a brand needs the account settings")
    tracked = settings.filter(col("source") == source).select("account_id", "label")
    if not brand:
        raise NoMatchError(
            "name either an account id or a brand", "tracked accounts", tracked
        )
    matches = tracked.filter(_matches_term(lit(brand)))
    error_prefix = f"{brand!r} must match exactly one {source} account, but matches"
    match matches.take(2):
        case [account]:
            return account.account_id
        case []:
            raise NoMatchError(f"{error_prefix} none", "tracked accounts", tracked)
        case _:
            raise AmbiguousMatchError(f"{error_prefix} several", "matches", matches)


def filter_by_account(
    df: DataFrame,
    source: str,
    account_id: str | None = None,
    brand: str | None = None,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Filter `df` to the account given by id or brand. If neither is given, keep all accounts."""
    if not account_id and not brand:
        return df
    return df.filter(
        col("account_id") == resolve_account(settings, source, account_id, brand)
    )


def discover_accounts(
    listings: DataFrame,
    settings: DataFrame,
    events: DataFrame,
    activity_range: DateRange,
) -> DataFrame:
    """Flag listed accounts that are already tracked or have a duplicate name under one parent.

    Among GA4 properties with the same name, usually only one still collects data, so for those
    `active_recently` indicates whether the property had an event in `activity_range`.
    """
    name_keys = ["login", "source", "parent", "name"]
    duplicate_names = (
        listings.groupBy(*name_keys).agg((count("*") > 1).alias("twin")).filter("twin")
    )
    tracked = settings.select(*ACCOUNT_KEY, lit(True).alias("tracked"))
    active = events.filter(activity_range.holds_time()).select(
        "account_id", lit(True).alias("active")
    )
    # Pre-aggregate the status flags per account so that a single join adds them to the listings.
    account_status = (
        union_by_name(tracked, active.withColumn("source", lit(GA4.name)))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("tracked").alias("tracked"), F.max("active").alias("active"))
    )
    flagged = join_lookup(listings, duplicate_names, name_keys, ["account_id"])
    flagged = join_lookup(
        flagged, account_status, ACCOUNT_KEY, name_keys, count_in=listings
    )
    is_ga4_duplicate = col("twin") & (col("source") == GA4.name)
    return flagged.select(
        *listings.columns,
        isnotnull("twin").alias("duplicate_name"),
        isnotnull("tracked").alias("configured"),
        when(is_ga4_duplicate, isnotnull("active")).alias("active_recently"),
    )


def evaluate_requests(
    requests: DataFrame, listings: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return the `outcome` per request and distinct account id, with the `name` its login sees.

    A request is `rejected` entirely if it includes any account not visible to its login. Among the
    remaining requests, an untracked account is `added` by the earliest one, and everything else is
    `skipped`. Aggregating to find the earliest equals applying requests in order, without a loop.
    """
    visible_accounts = listings.groupBy("login", *ACCOUNT_KEY).agg(
        F.min(null_if_empty(col("name"))).alias("name"), lit(True).alias("visible")
    )
    requested_accounts = requests.select(
        "request_id",
        "login",
        "source",
        struct("requested_at", "request_id").alias("turn"),
        explode(array_distinct("account_ids")).alias("account_id"),
    )
    access_checks = join_lookup(
        requested_accounts, visible_accounts, ["login", *ACCOUNT_KEY], ["request_id"]
    ).withColumn(
        "granted", bool_and(isnotnull("visible")).over(Window.partitionBy("request_id"))
    )
    new_accounts = (
        access_checks.filter("granted")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("turn")["request_id"].alias("request_id"), lit(True).alias("adds"))
        .join(settings, list(ACCOUNT_KEY), "left_anti")
    )
    outcome = (
        when(col("adds"), "added").when(col("granted"), "skipped").otherwise("rejected")
    )
    return access_checks.join(
        new_accounts, ["request_id", *ACCOUNT_KEY], "left"
    ).select("request_id", *ACCOUNT_KEY, outcome.alias("outcome"), "login", "name")


def get_added_accounts(decisions: DataFrame) -> DataFrame:
    """Return the `label` and `owner` of each account that `evaluate_requests` marked as added."""
    return decisions.filter(col("outcome") == "added").select(
        *ACCOUNT_KEY,
        col("name").alias("label"),
        nullif(col("login"), lit(DEFAULT_LOGIN)).alias("owner"),
    )


def merge_accounts(settings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Append the accounts added by `evaluate_requests` to `settings`. Existing rows are unchanged."""
    return union_by_name(settings, get_added_accounts(decisions))


def _current_name(catalog: Catalog) -> Column:
    account_id = col("account_id")
    label = col("label")
    stored_name = col("account_name")
    names_by_source = (
        when(
            col("source") == source.name,
            display_name(source, account_id, label, stored_name),
        )
        for source in catalog
    )
    return coalesce(*names_by_source, null_if_empty(label), stored_name)


def relabel_accounts(
    facts: DataFrame, settings: DataFrame, catalog: Catalog = BUILT_IN
) -> DataFrame:
    """Apply current account names to fact rows, so each account's history falls under one brand."""
    labels = settings.select(*ACCOUNT_KEY, "label")
    grain = ["date", "campaign", map_values("extras")]
    labelled = join_lookup(facts, labels, ACCOUNT_KEY, grain)
    return labelled.withColumn("account_name", _current_name(catalog)).select(
        *facts.columns
    )


def preview_renames(
    facts: DataFrame, settings: DataFrame, catalog: Catalog = BUILT_IN
) -> DataFrame:
    """Return each stored account name with the name it would be relabelled to and its row count."""
    name_counts = facts.groupBy(*ACCOUNT_KEY, "account_name").agg(
        count("*").alias("row_count")
    )
    labelled = name_counts.join(
        settings.select(*ACCOUNT_KEY, "label"), list(ACCOUNT_KEY), "left"
    )
    return labelled.withColumn("new_name", _current_name(catalog)).select(
        *ACCOUNT_KEY,
        col("account_name").alias("old_name"),
        "new_name",
        (col("account_name") != col("new_name")).alias("changed"),
        "row_count",
    )


def find_tracking_mismatches(
    settings: DataFrame, facts: DataFrame, events: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Return the accounts whose settings and data disagree, with the mismatch type in `finding`.

    An account is `never_loaded` if it is tracked but has no core rows, `no_longer_tracked` if it
    has core rows but is no longer synced, and `untracked_traffic` if it appears only in raw data.
    """

    def select_raw_traffic(df: DataFrame, source: str, date_col: Column) -> DataFrame:
        return df.select(
            lit(source).alias("source"), "account_id", date_col.alias("raw")
        )

    account_records = union_by_name(
        settings.select(*ACCOUNT_KEY, lit(True).alias("tracked")),
        filter_core_rows(facts).select(*ACCOUNT_KEY, col("date").alias("loaded")),
        select_raw_traffic(events, GA4.name, to_date("ts")),
        select_raw_traffic(impressions, GSC.name, col("date")),
    )
    is_tracked = count("tracked") > 0
    is_loaded = count("loaded") > 0
    finding = (
        when(is_tracked, when(~is_loaded, "never_loaded"))
        .when(is_loaded, "no_longer_tracked")
        .otherwise("untracked_traffic")
    )
    return (
        account_records.groupBy(*ACCOUNT_KEY)
        .agg(
            finding.alias("finding"),
            F.max("loaded").alias("latest_loaded"),
            F.max("raw").alias("latest_traffic"),
        )
        .filter(isnotnull("finding"))
    )
