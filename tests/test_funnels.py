import random
import statistics
from collections import defaultdict
from dataclasses import asdict

import pytest

from brandtally.choices import AmbiguousMatchError, NoMatchError
from brandtally.dates import DateRange
from brandtally.operators import funnels
from brandtally.operators.funnels import Step
from brandtally.operators.sessions import USER_KEY
from brandtally.operators.skew import HotKeys
from brandtally.queries.agency import PURCHASE_FUNNEL
from tests.brute_force import (
    EVENT_NAMES,
    find_funnel_path,
    random_events,
    events_by_user,
)
from tests.support import TODAY, after, assert_rows_equal, march, rows

MARCH = DateRange(march(1), TODAY)
VIEW = Step("View", "page_view")
CART = Step("Cart", "add_to_cart")


@pytest.mark.parametrize(("seed", "step_count"), [(1, 2), (2, 3), (3, 5), (4, 10)])
@pytest.mark.parametrize("in_bursts", [False, True])
@pytest.mark.usefixtures("busy_keys_are_hot", "no_broadcast")
def test_user_paths_match_brute_force_reference(
    make, monkeypatch, seed, step_count, in_bursts
):
    monkeypatch.setattr(funnels, "BLOCK_BITS", (3, 5))
    rng = random.Random(seed)
    steps = [Step("step", rng.choice(EVENT_NAMES)) for _ in range(step_count)]
    events = random_events(seed, count=800)
    if in_bursts:
        events = [
            event | {"ts": after(seconds=event["event_id"] % 150)} for event in events
        ]
    expected = [
        (*user_key, [event["event_id"] for event in path])
        for user_key, user_events in events_by_user(events).items()
        if (path := find_funnel_path(user_events, steps))
    ]
    hits_df = funnels.step_hits(make.events(*events), steps)
    paths_df = funnels.user_paths(hits_df, HotKeys.of(hits_df, USER_KEY), step_count)
    assert_rows_equal(rows(paths_df, *USER_KEY, "path.event_id"), expected)


def test_steps_match_in_order_and_each_event_counts_once(make):
    journeys = {
        "done": "VVC",
        "stopped": "VV",
        "once": "VC",
        "backwards": "CV",
        None: "VVC",
    }
    names = {"V": "page_view", "C": "add_to_cart"}
    events_df = make.events(
        *(
            {"user_id": user, "event": names[e]}
            for user, journey in journeys.items()
            for e in journey
        ),
        {"user_id": "stopped", "event": "add_to_cart", "ts": after(hours=12)},
        {"account_id": "idle", "event": "scroll"},
        {"account_id": "anonymous", "user_id": None},
    )
    assert rows(
        funnels.funnel(events_df.union(events_df), [VIEW, VIEW, CART], MARCH)
    ) == [
        ("a", 1, "1. View", 4, 0.5, 2, 0.5),
        ("a", 2, "2. View", 2, 0.5, 1, 0.5),
        ("a", 3, "3. Cart", 1, 1.0, 0, 0.0),
        ("idle", 1, "1. View", 0, 0.0, 0, 0.0),
        ("idle", 2, "2. View", 0, 0.0, 0, 0.0),
        ("idle", 3, "3. Cart", 0, 1.0, 0, 0.0),
    ]


@pytest.mark.parametrize(
    "steps", [[VIEW], 11 * [VIEW], [VIEW, Step("", "x")], [VIEW, Step("x", "")]]
)
def test_funnel_rejects_invalid_steps(make, steps):
    with pytest.raises(ValueError, match="needs"):
        funnels.funnel(make.events(), steps, MARCH)


def test_funnel_by_segment_matches_reference_counts_and_medians(make):
    events = random_events(5, count=1_500, users=25)
    steps = PURCHASE_FUNNEL[:3]
    durations_by_segment = defaultdict(lambda: [[], [], []])
    for (account_id, _), user_events in events_by_user(events).items():
        path = find_funnel_path(user_events, steps)
        for index, event in enumerate(path):
            seconds = (event["ts"] - path[0]["ts"]).total_seconds()
            durations_by_segment[account_id, path[0]["channel"]][index].append(seconds)
    expected = [
        (
            *segment,
            step_no,
            len(durations),
            statistics.median(durations) if durations else None,
        )
        for segment, durations_by_step in durations_by_segment.items()
        for step_no, durations in enumerate(durations_by_step, start=1)
    ]
    actual_df = funnels.funnel_by_segment(make.events(*events), steps, "channel")
    assert_rows_equal(actual_df.collect(), expected)


@pytest.mark.usefixtures("with_and_without_hot_keys")
def test_saved_funnels_filter_on_params_and_report_invalid_definitions(make):
    def build_definition(**step_filters):
        return {
            "steps": [asdict(Step("First", "page_view", **step_filters)), asdict(CART)]
        }

    valid_cases = [
        (build_definition(), 1),
        (build_definition(), 1),
        (build_definition(page="/shop"), 1),
        (build_definition(page="/Shop"), 0),
        (build_definition(page="/shop", match_mode="exact"), 0),
        (build_definition(page="/shop", match_mode="unheard of"), 1),
        (build_definition(param_name="tag", param_value="b", match_mode="exact"), 1),
        (build_definition(param_name="tag", page="/shop"), 0),
        (build_definition(param_name="absent"), 1),
        (build_definition(param_name="", param_value="anything"), 1),
        (build_definition() | {"date_to": march(29)}, 0),
        (build_definition() | {"account_id": "no events"}, 0),
    ]
    invalid_definitions = [{"steps": [asdict(VIEW)]}, {"steps": [asdict(VIEW), None]}]
    defaults = {"account_id": "a", "date_from": march(1), "date_to": TODAY}
    definitions = [definition for definition, _ in valid_cases] + invalid_definitions
    params = [("page_location", "https://a.example/shop"), ("tag", None), ("tag", "b")]
    result = funnels.run_saved_funnels(
        make.table("saved_funnels", definitions, funnel_id=int, **defaults),
        make.events({"params": params}, {"event": "add_to_cart"}),
    )
    assert_rows_equal(
        rows(result.steps, "funnel_id", "step_no", "active_users"),
        [(n, s, users) for n, (_, users) in enumerate(valid_cases, 1) for s in (1, 2)],
    )
    assert rows(result.refused, "funnel_id", "reason") == [
        (13, funnels.STEP_COUNT_ERROR),
        (14, funnels.INVALID_STEP_ERROR),
    ]


@pytest.fixture
def ask_for(make):
    labels = {"a": "Acme Cycles", "b": "Birch CYCLES", "cedar": None}
    accounts = ({"account_id": key, "label": label} for key, label in labels.items())
    settings_df = make.settings(*accounts, {"source": "gsc", "label": "Birch"})
    events_df = make.events({}, {"event": "add_to_cart"}, {"account_id": "b"})
    return lambda **kwargs: funnels.account_funnel(
        events_df, settings_df, [VIEW, CART], MARCH, **kwargs
    )


@pytest.mark.parametrize(
    ("named", "account", "users"),
    [
        ({"brand": "birch"}, ("b", "Birch CYCLES"), [1, 0]),
        ({"brand": "birch", "account_id": "a"}, ("a", "Acme Cycles"), [1, 1]),
        ({"account_id": "untracked"}, ("untracked", None), [0, 0]),
    ],
)
def test_account_funnel_resolves_account_by_id_or_unique_brand(
    ask_for, named, account, users
):
    actual = rows(
        ask_for(**named), "step_no", "account_id", "account_label", "active_users"
    )
    assert actual == [
        (step_no, *account, count) for step_no, count in enumerate(users, start=1)
    ]


@pytest.mark.parametrize(
    ("brand", "refusal", "offered"),
    [
        ("cycles", AmbiguousMatchError, "a b"),
        ("oak", NoMatchError, "a b cedar"),
        (None, NoMatchError, "a b cedar"),
    ],
)
def test_unresolved_account_error_lists_all_candidates(
    ask_for, brand, refusal, offered
):
    with pytest.raises(refusal) as exc_info:
        ask_for(brand=brand)
    assert [
        row.account_id for row in exc_info.value.choices.collect()
    ] == offered.split()
