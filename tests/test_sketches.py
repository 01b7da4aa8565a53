from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from brandtally.dates import DateRange, resolve_range
from brandtally.operators import sketches
from brandtally.queries import search, web
from tests.support import TODAY, after, march, rows


def test_approx_unique_users_are_close_to_exact_count(spark, tables):
    user_days = defaultdict(set)
    for account_id, user_id, ts in rows(
        tables["web_events"], "account_id", "user_id", "ts"
    ):
        for range_name in ("last_7d", "last_30d", "ytd"):
            if (
                user_id is not None
                and resolve_range(TODAY, range_name).start <= ts.date() <= TODAY
            ):
                user_days[account_id, range_name].add((user_id, ts.date()))
    estimates = web.approx_unique_users(spark, tables.folder).collect()
    assert {row[:2] for row in estimates} == set(user_days)
    for row in estimates:
        exact_count = len({user for user, _ in user_days[row[:2]]})
        assert row.summed_daily_users == len(user_days[row[:2]])
        assert abs(row.unique_users - exact_count) <= max(2, 0.05 * exact_count)


def test_unique_users_counts_empty_user_id_but_not_null(make):
    records = [{"user_id": user} for user in ("", "", None, "u")]
    events = make.events(
        *records, {"ts": after(days=-1)}, {"account_id": "b", "user_id": None}
    )
    ranges = {"today": DateRange(TODAY, TODAY), "two days": DateRange(march(29), TODAY)}
    assert rows(
        sketches.unique_users(sketches.daily_user_sketches(events), ranges)
    ) == [
        ("a", "today", 2, 2),
        ("a", "two days", 3, 2),
    ]


def test_sketch_size_is_bounded_for_large_account(spark):
    events = spark.range(300_000).selectExpr(
        "'a' AS account_id",
        "CAST(id % 100000 AS string) AS user_id",
        "make_timestamp_ntz(2025, 3, 1 + id DIV 100000, 0, 0, 0) AS ts",
    )
    daily_sketches = sketches.daily_user_sketches(events)
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    (row,) = sketches.unique_users(
        daily_sketches, {"all": DateRange(march(1), TODAY)}
    ).collect()
    assert row.summed_daily_users == 300_000 and abs(row.unique_users - 100_000) < 3_000


def assert_within_one_percent_of_rank(impressions, estimates):
    positions = defaultdict(list)
    non_null_df = impressions.dropna(subset="position")
    for *key, position in rows(non_null_df, "account_id", "device", "position"):
        positions[tuple(key)].append(position)
    estimate_rows = estimates.collect()
    assert {row[:2] for row in estimate_rows} == set(positions)
    for row in estimate_rows:
        values = positions[row[:2]]
        assert row.impressions == len(values) and row.p50 <= row.p90
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90)):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def assert_finds_the_frequent_queries(impressions, estimates):
    counts = Counter(rows(impressions.dropna(subset="query"), "account_id", "query"))
    site_totals = Counter(site for site, _ in counts.elements())
    estimates_by_key = {row[:2]: row for row in estimates.collect()}
    assert {key for key, n in counts.items() if 100 * n >= site_totals[key[0]]} <= set(
        estimates_by_key
    )
    for key, row in estimates_by_key.items():
        assert row.site_impressions == site_totals[key[0]] <= 200 * counts[key]
        assert 200 * abs(row.impressions - counts[key]) <= row.site_impressions


def test_search_log_estimates_are_within_error_bounds(spark, tables):
    log = tables["search_log"]
    assert_within_one_percent_of_rank(
        log, search.approx_position_percentiles(spark, tables.folder)
    )
    assert_finds_the_frequent_queries(
        log, search.approx_top_queries(spark, tables.folder)
    )


def test_long_tail_estimates_are_within_error_bounds(spark):
    impressions = spark.range(0, 120_000, numPartitions=7).selectExpr(
        "'a' AS account_id",
        "CAST(NULL AS string) AS device",
        "CAST(pmod(hash(id), 9000) / 100 AS double) AS position",
        """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare'
                WHEN id % 5 = 2 THEN '' ELSE CAST(id AS string) END AS query""",
    )
    percentiles = sketches.position_percentiles(impressions, ["account_id", "device"])
    assert_within_one_percent_of_rank(impressions, percentiles)
    assert_finds_the_frequent_queries(
        impressions, sketches.frequent_queries(impressions)
    )
