import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from brandtally.operators import attribution, brand_model
from brandtally.operators.anomalies import traffic_anomalies
from brandtally.operators.attribution import channel_attribution
from brandtally.operators.forecast import forecast_errors, forecast_sessions
from brandtally.operators.sessions import sessions
from brandtally.queries import models
from tests.brute_force import CONVERSIONS, random_events, sessionize
from tests.support import TODAY, after, assert_rows_equal, march, rows


def conversion_probability(journeys, removed_channel=None):
    """Compute the Markov chain's conversion probability by fixed-point iteration."""
    transitions = Counter(
        pair for journey in journeys for pair in itertools.pairwise(journey)
    )
    outgoing_counts = Counter(origin for origin, _ in transitions.elements())
    probabilities = Counter()
    for _ in range(2_000):
        previous = probabilities
        probabilities = Counter({"won": 1.0})
        for (origin, target), count in transitions.items():
            if target != removed_channel:
                probabilities[origin] += (
                    count / outgoing_counts[origin] * previous[target]
                )
    return probabilities["start"]


def expected_credit(events):
    journeys_by_account = defaultdict(list)
    for (account_id, _), user_sessions in sessionize(events).items():
        journey = ["start"]
        for session in user_sessions:
            journey.append(session[0]["channel"] or "(not set)")
            if any(event["event"] in CONVERSIONS for event in session):
                journeys_by_account[account_id].append([*journey, "won"])
                break
        else:
            journeys_by_account[account_id].append([*journey, "lost"])
    for account_id, journeys in journeys_by_account.items():
        conversions, baseline = sum(
            journey[-1] == "won" for journey in journeys
        ), conversion_probability(journeys)
        channels = {
            channel for journey in journeys for channel in journey[1:-1] if conversions
        }
        effects = {
            channel: 1 - conversion_probability(journeys, channel) / baseline
            for channel in channels
        }
        for channel, effect in effects.items():
            journey_count = sum(channel in journey for journey in journeys)
            yield account_id, channel, journey_count, effect, conversions * effect / sum(
                effects.values()
            )


@pytest.fixture(
    params=[3_000, 2, 0], ids=["one matrix", "some eliminated", "all eliminated"]
)
def either_solver(request, monkeypatch):
    monkeypatch.setattr(attribution, "MOST_MATRIX_CHANNELS", request.param)


@pytest.mark.usefixtures("either_solver")
def test_attribution_matches_brute_force_removal_effects(make):
    events = [
        event | {"event": "purchase" if event["event_id"] % 25 == 0 else "page_view"}
        for event in random_events(7, count=1_200, users=30)
    ]
    actual_df = channel_attribution(sessions(make.events(*events)))
    assert_rows_equal(actual_df.collect(), expected_credit(events))


@pytest.mark.usefixtures("either_solver")
def test_attribution_zeroes_non_converting_channels_and_omits_non_converting_accounts(
    make,
):
    events = make.events(
        {"channel": "Email", "event": "purchase"},
        {"channel": "After the win", "ts": after(days=1)},
        {"user_id": "v", "channel": "Email"},
        *(
            {"user_id": "v", "channel": "Dead end", "ts": after(days=day)}
            for day in (1, 2, 3)
        ),
        {"account_id": "no wins"},
    )
    assert rows(channel_attribution(sessions(events))) == [
        ("a", "Dead end", 1, 0.0, 0.0),
        ("a", "Email", 2, 1.0, 1.0),
    ]


def test_state_elimination_matches_matrix_inversion_for_many_channels(
    make, monkeypatch
):
    rng = random.Random(1)
    channels = [str(i) for i in range(1_500)]
    journeys = [["0"] * 1_000, ["1", "2"] * 500]
    journeys += [
        [name, *rng.choices(channels[:20], k=2), rng.choice(channels)]
        for name in channels
    ]
    records = (
        {
            "user_id": user,
            "session_no": n,
            "channel": name,
            "conversions": n // len(path) * user % 2,
        }
        for user, path in enumerate(journeys)
        for n, name in enumerate(path, start=1)
    )
    schema = "account_id string, user_id int, session_no int, channel string, conversions int"
    sessions_df = make.table(schema, records, account_id="a")
    actual = channel_attribution(sessions_df).collect()
    monkeypatch.setattr(attribution, "CELLS_PER_MOVE", 10**9)
    assert len(actual) == 1_500
    assert_rows_equal(actual, channel_attribution(sessions_df).collect())


def test_forecast_beats_last_week_baseline_on_held_out_days(spark, data_dir):
    forecasts = models.forecast_daily_sessions(spark, str(data_dir / "sf0.1"))
    days, forecast_error, baseline_error = (
        forecast_errors(forecasts).groupBy().sum().first()
    )
    assert days >= 500 and forecast_error < 0.9 * baseline_error
    assert rows(forecasts.agg(F.min("date"), F.max("date"))) == [(march(16), march(29))]


def test_data_after_cutoff_does_not_leak_into_forecast(tables):
    after_cutoff = col("date") > march(15)
    inflated = tables.facts.withColumn(
        "sessions", col("sessions") + after_cutoff.cast("int") * 10**6
    )
    original_forecast, inflated_forecast = (
        rows(
            forecast_sessions(facts, march(15)),
            "account_id",
            "date",
            "baseline",
            "forecast",
        )
        for facts in (tables.facts, inflated)
    )
    assert original_forecast and original_forecast == inflated_forecast


def test_forecast_requires_full_last_week_of_history(make):
    sessions_by_account = {
        "sparse": [None, 0, 0, 7, 0, 0, 0],
        "silent": 7 * [0],
        "negative": [-5, 9, 9, 9, 9, 9, 9],
        "short": 6 * [9],
    }
    facts = make.facts(
        *(
            {"account_id": account_id, "date": march(day), "sessions": session_count}
            for account_id, daily_sessions in sessions_by_account.items()
            for day, session_count in enumerate(daily_sessions, start=9)
        ),
        {"account_id": "sparse", "date": march(19)},
    )
    forecasts = forecast_sessions(facts, march(15)).collect()
    assert Counter(row.account_id for row in forecasts) == {
        "sparse": 14,
        "negative": 14,
    }
    assert all(0 <= row.forecast < 20 for row in forecasts)
    sparse = {
        r.date.day: (r.actual, r.baseline)
        for r in forecasts
        if r.account_id == "sparse"
    }
    assert [sparse[day] for day in (18, 19, 26)] == [(None, 0), (0, 7), (None, 7)]


def test_year_old_history_affects_weekly_seasonality(make):
    def make_week(account_id, weeks_ago, saturday_sessions):
        days = (march(day) - timedelta(weeks=weeks_ago) for day in range(9, 16))
        daily_sessions = zip(days, [*6 * [90], saturday_sessions], strict=True)
        return [
            {"account_id": account_id, "date": day, "sessions": n}
            for day, n in daily_sessions
        ]

    facts = make.facts(
        *make_week("old", 52, 900), *make_week("old", 0, 90), *make_week("young", 0, 90)
    )
    saturday_df = forecast_sessions(facts, march(15)).filter(col("date") == march(22))
    (_, old_forecast), (_, young_forecast) = rows(saturday_df, "account_id", "forecast")
    assert young_forecast == pytest.approx(90) and old_forecast > 130


def traffic(account_id, base_sessions, days, factors, growth=1.005):
    """Yield noisy daily sessions with weekend dips; `factors` maps age in days to a multiplier."""
    rng = random.Random(account_id)
    for age in range(days):
        day = TODAY - timedelta(age)
        mean = base_sessions / growth**age * (0.4 if day.weekday() > 4 else 1)
        noisy = max(0, rng.gauss(mean, 0.06 * mean + mean**0.5))
        yield {
            "account_id": account_id,
            "date": day,
            "sessions": round(noisy * factors.get(age, 1)),
        }


def flagged(make, *records):
    anomalies = traffic_anomalies(make.facts(*records))
    return set(rows(anomalies, "account_id", f"datediff('{TODAY}', date)", "direction"))


def test_detects_injected_anomalies_but_not_weekends_or_growth(make):
    assert flagged(
        make,
        *traffic("big", 5_000, 120, {20: 3.0, 0: 0.0}),
        *traffic("medium", 300, 120, {45: 0.2}),
        *traffic("tiny", 2, 120, {}),
        *traffic("booming", 50_000, 200, {}, growth=1.03),
    ) == {("big", 0, "drop"), ("big", 20, "spike"), ("medium", 45, "drop")}


def test_outage_is_flagged_for_its_exact_duration(make):
    outages = {f"{days} days": range(days) for days in (7, 14, 21, 28)} | {
        "over": range(10, 38)
    }
    accounts = (
        traffic(name, 1_000, 70, dict.fromkeys(ages, 0))
        for name, ages in outages.items()
    )
    assert flagged(make, *itertools.chain(*accounts)) == {
        (name, age, "drop") for name, ages in outages.items() for age in ages
    }


def test_low_volume_account_is_flagged_only_for_sustained_zero_traffic(make):
    outage = traffic("silent", 5, 90, dict.fromkeys(range(28), 0), growth=1)
    anomalies = flagged(
        make, *outage, *traffic("one quiet day", 5, 90, {9: 0}, growth=1)
    )
    assert {("silent", age, "drop") for age in range(28)} <= anomalies
    assert all(name == "silent" and age < 31 for name, age, _ in anomalies)


def test_anomaly_detection_handles_short_histories_and_null_values(make):
    short = itertools.chain(
        *(traffic(f"short {age}", 200, 10, {age: 100}) for age in range(10))
    )
    *normal, oldest = traffic("blank", 200, 30, {})
    edge_cases = [
        oldest | {"sessions": None},
        {"source": "unknown"},
        {"account_id": "one", "sessions": 5},
    ]
    assert flagged(make, *short, *normal, *edge_cases) == {
        *((f"short {age}", age, "spike") for age in range(10)),
        ("blank", 29, "blank"),
        ("a", 0, "blank"),
    }


@pytest.fixture(scope="module")
def brand_scores(tables):
    return brand_model.score_queries(tables["search_log"], tables["account_settings"])


def test_branded_queries_outscore_non_branded_on_held_out_sites(brand_scores):
    scored = brand_scores.queries.collect()
    assert all(0 <= row.score <= 1 for row in scored)
    pos, neg = (
        [row.score for row in scored if row.branded is label] for label in (True, False)
    )
    auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.9
    assert brand_scores.held_out_auc == pytest.approx(auc, abs=1e-3)


def test_site_brand_terms_do_not_leak_into_own_scores_and_can_be_suggested(
    tables, brand_scores
):
    settings = tables["account_settings"]
    site = (
        brand_scores.queries.filter("branded")
        .orderBy(desc("impressions"))
        .first()
        .account_id
    )
    is_site = col("account_id") == site
    rescored = brand_model.score_queries(
        tables["search_log"], settings.filter(~is_site)
    ).queries
    assert rows(rescored.filter(is_site), "query", "score") == rows(
        brand_scores.queries.filter(is_site), "query", "score"
    )
    top_term = (
        brand_model.suggest_terms(rescored)
        .filter(is_site)
        .filter("rank_no = 1")
        .first()
        .term
    )
    assert top_term in [
        term.lower() for term in settings.filter(is_site).first().brand_terms
    ]


def test_scores_are_neutral_without_brand_terms(make):
    edge_cases = [{"query": ""}, {"query": "?!", "account_id": ""}, {"query": None}]
    scores = brand_model.score_queries(make.impressions(*edge_cases), make.settings())
    assert rows(scores.queries, "branded", "score") == 2 * [(None, 0.5)]
    assert scores.held_out_auc is None
