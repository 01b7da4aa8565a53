"""Builders for synthetic platform API responses and connector JSON lines used in tests."""

import json


def web_page(dimensions, metrics, *records):
    def build_cells(values):
        return [{"value": value} for value in values]

    return json.dumps(
        {
            "dimensionHeaders": [{"name": name} for name in dimensions],
            "metricHeaders": [{"name": name} for name in metrics],
            "rows": [
                {"dimensionValues": build_cells(d), "metricValues": build_cells(m)}
                for d, m in records
            ],
        }
    )


def search_page(*records):
    """Build a JSON search response page from `(*keys, clicks)` records."""
    return json.dumps(
        {"rows": [{"keys": keys, "clicks": clicks} for *keys, clicks in records]},
        default=str,
    )


def line(**fields):
    return json.dumps({"date": "2025-03-30", "account_id": "a"} | fields)
