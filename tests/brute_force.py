"""Random events, and the obvious single-machine answers to check the distributed ones against."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

EVENT_NAMES = ("page_view", "add_to_cart", "begin_checkout", "purchase", "Purchase")
CONVERSIONS = ("purchase", "form_submit", "call_click")
SESSION_GAP = timedelta(minutes=30)
ONE_MICROSECOND = timedelta(microseconds=1)


def random_events(seed, count=400, users=6):
    """Bursts, ties, gaps around 30 minutes, nulls and copies, across a daylight-saving change."""
    chance = random.Random(seed)
    short = [timedelta(0), timedelta(seconds=1), timedelta(seconds=2.5)]
    pauses = 4 * short + [
        SESSION_GAP - ONE_MICROSECOND,
        SESSION_GAP,
        SESSION_GAP + ONE_MICROSECOND,
        SESSION_GAP / 2,
        timedelta(days=2),
    ]
    clocks = defaultdict(lambda: datetime(2025, 3, 9, 1, 10))
    events = []
    for event_id in chance.sample(range(10 * count), count):
        user = chance.choice([None, "", *3 * ["crawler"], *map(str, range(users))])
        key = (chance.choice("aab"), user)
        clocks[key] += chance.choice(pauses)
        address = {
            "key": "page_location",
            "value": chance.choice(["/products/1", "/", None]),
        }
        events.append(
            {
                "event_id": event_id,
                "ts": clocks[key],
                "received_at": clocks[key]
                + timedelta(days=chance.choice([0, 0, 30, 31])),
                "account_id": key[0],
                "user_id": user,
                "event": chance.choice(EVENT_NAMES),
                "params": chance.choice(
                    [None, [], [address], [{"key": None}, address], [address]]
                ),
                "page": chance.choice(["/", "/b", None]),
                "channel": chance.choice(["Direct", "Email", "Paid", None]),
                "engagement_seconds": chance.choice([None, 0.5, 4.0]),
                "revenue": chance.choice([None, 2.25]),
            }
        )
    events += chance.choices(events, k=count // 5)
    chance.shuffle(events)
    return events


def events_by_user(events):
    """Each known user's distinct events in order."""
    by_user = defaultdict(list)
    distinct = {event["event_id"]: event for event in events}.values()
    for event in sorted(distinct, key=lambda event: (event["ts"], event["event_id"])):
        if event["user_id"] is not None:
            by_user[event["account_id"], event["user_id"]].append(event)
    return by_user


def sessionize(events):
    """Each known user's sessions, as lists of events."""
    by_user = defaultdict(list)
    for user, timeline in events_by_user(events).items():
        for event in timeline:
            if (
                not by_user[user]
                or event["ts"] - by_user[user][-1][-1]["ts"] > SESSION_GAP
            ):
                by_user[user].append([])
            by_user[user][-1].append(event)
    return by_user


def find_funnel_path(timeline, steps):
    """The events by which one user takes `steps`, which test at most the page."""
    path = []
    for event in timeline:
        if len(path) < len(steps):
            step = steps[len(path)]
            pages = [p.get("value") or "" for p in event["params"] or []]
            on_page = not step.page or any(step.page in page for page in pages)
            if event["event"] == step.event and on_page:
                path.append(event)
    return path
