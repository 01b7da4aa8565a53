from datetime import date

import pytest

from brandtally.dates import ONE_DAY, DateRange, merge_days_into_ranges, resolve_range


def span(start, end):
    return DateRange(date.fromisoformat(start), date.fromisoformat(end))


JULY_4 = date(2026, 7, 4)
JUNE = span("2026-06-01", "2026-06-30")


@pytest.mark.parametrize(
    ("preset", "expected"),
    [
        ("last_7d", span("2026-06-27", "2026-07-04")),
        ("last_30d", span("2026-06-04", "2026-07-04")),
        (None, span("2026-06-04", "2026-07-04")),
        ("last_90d", span("2026-04-05", "2026-07-04")),
        ("this_month", span("2026-07-01", "2026-07-04")),
        ("last_month", JUNE),
        ("ytd", span("2026-01-01", "2026-07-04")),
    ],
)
def test_resolves_presets(preset, expected):
    assert resolve_range(JULY_4, preset) == expected


def test_last_month_crosses_year_boundary():
    assert resolve_range(date(2026, 1, 1), "last_month") == span(
        "2025-12-01", "2025-12-31"
    )


def test_explicit_dates_override_preset_and_end_defaults_to_today():
    assert resolve_range(JULY_4, "ytd", JUNE.start, JUNE.end) == JUNE
    assert resolve_range(JULY_4, "ytd", JUNE.start) == DateRange(JUNE.start, JULY_4)


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        ({"date_to": JULY_4}, "needs a start"),
        ({"date_from": JUNE.end, "date_to": JUNE.start}, "reversed"),
        ({"preset": "last_14d"}, "last_7d"),
        ({"preset": ""}, "unknown date preset"),
    ],
)
def test_rejects_invalid_range_arguments(request_, message):
    with pytest.raises(ValueError, match=message):
        resolve_range(JULY_4, **request_)


@pytest.mark.parametrize(
    ("dates", "mode", "expected"),
    [
        (JUNE, "prev_period", span("2026-05-02", "2026-05-31")),
        (JUNE, "prev_day", span("2026-05-31", "2026-06-29")),
        (JUNE, "prev_week", span("2026-05-25", "2026-06-23")),
        (JUNE, "prev_month", span("2026-05-01", "2026-05-30")),
        (
            span("2026-01-31", "2026-03-31"),
            "prev_month",
            span("2025-12-31", "2026-02-28"),
        ),
        (
            span("2024-02-01", "2024-02-29"),
            "prev_year",
            span("2023-02-01", "2023-02-28"),
        ),
    ],
)
def test_shifts_range_by_comparison_mode(dates, mode, expected):
    assert dates.shifted(mode) == expected


@pytest.mark.parametrize("size", [1, 7, 30, 90])
def test_chunks_cover_range_without_gaps_or_overlap(size):
    chunks = JUNE.chunks(size)
    assert (chunks[0].start, chunks[-1].end) == (JUNE.start, JUNE.end)
    assert all(
        a.end + ONE_DAY == b.start and a.days == size
        for a, b in zip(chunks, chunks[1:])
    )


def test_merges_consecutive_days_into_ranges():
    days = [date(2026, 6, day) for day in (5, 1, 2, 2, 3)]
    assert merge_days_into_ranges(days) == [
        span("2026-06-01", "2026-06-03"),
        span("2026-06-05", "2026-06-05"),
    ]
