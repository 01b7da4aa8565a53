"""Test that rows per task stay constant as input grows, regardless of shuffle partition config."""

import re

import pytest

from brandtally.dates import resolve_range
from brandtally.operators import skew, web_reports
from brandtally.operators.attribution import channel_attribution
from brandtally.operators.reconcile import find_duplicate_grains
from brandtally.operators.sessions import sessions
from brandtally.plans.adhoc import web_report
from tests.brute_force import random_events
from tests.support import NOON, assert_rows_equal, get_physical_plan, session_settings

ROWS = 2_000_000
# Allow a margin for sampling error in the row count estimate.
MIN_EXPECTED_TASKS = 0.9 * ROWS / skew.MIN_HOT_KEY_ROWS


@pytest.fixture(autouse=True)
def few_small_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def many_events(spark, make):
    ids = spark.range(ROWS).selectExpr("id AS event_id", "string(id DIV 5) AS user_id")
    return ids.crossJoin(make.events({"ts": NOON}).drop(*ids.columns))


def min_shuffle_tasks(df):
    """Return the minimum task count across explicit repartitions, or 1 if AQE may coalesce any."""
    shuffles = re.findall(r"(\d+)\), REPARTITION_BY_(NUM|COL)", get_physical_plan(df))
    return min(int(num_tasks) if kind == "NUM" else 1 for num_tasks, kind in shuffles)


def test_session_reports_use_enough_tasks(many_events):
    assert min_shuffle_tasks(web_reports.web_reports(many_events)) >= MIN_EXPECTED_TASKS


def test_higher_parallelism_does_not_change_reports(make, monkeypatch):
    crawler_events = [{"event_id": -n, "user_id": "crawler"} for n in range(1, 200)]
    events = make.events(*random_events(4, count=900, users=15), *crawler_events)

    def collect_reports():
        facts = web_reports.web_reports(events)
        return facts.withColumn("extras", facts["extras"].cast("string")).collect()

    expected = collect_reports()
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "FEWEST_SPREAD_ROWS", 0)
    monkeypatch.setattr(skew, "task_rows", lambda _: 150)
    assert_rows_equal(collect_reports(), expected)


def test_adhoc_web_report_uses_enough_tasks(many_events):
    report = web_report(
        many_events, ["page"], ["sessions"], resolve_range(NOON.date(), "ytd")
    )
    assert min_shuffle_tasks(report) >= MIN_EXPECTED_TASKS


def test_duplicate_grain_check_repartitions_into_enough_tasks_before_aggregating(
    spark, make
):
    accounts = spark.range(ROWS).selectExpr("string(id) AS account_id")
    duplicates_df = find_duplicate_grains(
        accounts.crossJoin(make.facts({}).drop("account_id"))
    )
    assert min_shuffle_tasks(duplicates_df) >= MIN_EXPECTED_TASKS
    assert (
        "Aggregate"
        not in get_physical_plan(duplicates_df).partition("REPARTITION_BY_NUM")[2]
    )


def test_event_reports_use_enough_tasks(many_events):
    assert (
        min_shuffle_tasks(web_reports.event_reports(many_events)) >= MIN_EXPECTED_TASKS
    )


def test_sessionization_uses_enough_tasks_and_one_shuffle(many_events):
    sessions_df = sessions(many_events)
    assert min_shuffle_tasks(sessions_df) >= MIN_EXPECTED_TASKS
    assert get_physical_plan(sessions_df).count("Exchange hashpartitioning") == 1


def test_channel_attribution_uses_enough_tasks(many_events):
    assert (
        min_shuffle_tasks(channel_attribution(sessions(many_events)))
        >= MIN_EXPECTED_TASKS
    )


def test_event_catalog_uses_enough_tasks(many_events):
    assert (
        min_shuffle_tasks(web_reports.event_catalog(many_events)) >= MIN_EXPECTED_TASKS
    )
