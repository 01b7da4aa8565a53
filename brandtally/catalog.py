"""Catalog of sources, their reports, and each report's dimensions and metrics.

Ingestion, queries and data quality checks are all driven by these definitions, so a custom
`Source` registered with `Catalog.including` behaves like a built-in one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from brandtally.facts import COMMON_DIMENSIONS, CORE, CORE_DIMENSIONS, CORE_METRICS

DEFAULT_LAG_DAYS = 2
IDENTIFIER = "[a-z][a-z0-9_]{0,99}"


def validate_identifiers(*names: str) -> None:
    """Raise `ValueError` if a name is not a portable column and directory name."""
    for name in names:
        if not re.fullmatch(IDENTIFIER, name):
            raise ValueError(
                f"{name!r} must be a lower-case name that matches {IDENTIFIER}"
            )


@dataclass(frozen=True)
class Report:
    """The schema of a source's data at one grain. Every report also has a date and an account.

    `metrics` can be summed; `non_additive` metrics, such as rates and averages, cannot. `tags` are
    dimensions derived at load time. `reconcile_on` names a metric whose total must not exceed
    that of the source's core report.
    """

    name: str
    description: str
    dimensions: tuple[str, ...] = ()
    metrics: tuple[str, ...] = ()
    non_additive: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()
    reconcile_on: str | None = None

    def __post_init__(self) -> None:
        validate_identifiers(self.name, *self.fields)
        if len(set(self.fields)) < len(self.fields):
            raise ValueError(f"report {self.name!r} declares a field twice")
        reserved_names = (
            {*COMMON_DIMENSIONS, "report", "extras"}
            | set(CORE_DIMENSIONS).difference(self.dimensions)
            | set(CORE_METRICS).difference(self.metrics)
        )
        if conflicts := sorted(reserved_names.intersection(self.fields)):
            raise ValueError(
                f"{conflicts} already mean something else in the fact table"
            )
        if self.reconcile_on not in (None, *self.metrics):
            raise ValueError(
                f"report {self.name!r} has no additive metric {self.reconcile_on!r}"
            )

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.dimensions, *self.tags, *self.metrics, *self.non_additive)


@dataclass(frozen=True)
class Source:
    """A platform and its reports.

    `native_names` maps field names to the platform's API names where they differ. `lag_days` is
    the expected reporting lag. An unlabelled account is named `name_prefix` plus its ID; if the
    prefix is None, it keeps the name from the source rows.
    """

    name: str
    reports: tuple[Report, ...] = ()
    native_names: Mapping[str, str] = field(default_factory=dict, hash=False)
    lag_days: int = DEFAULT_LAG_DAYS
    name_prefix: str | None = None
    uses_labels: bool = True

    def __post_init__(self) -> None:
        validate_identifiers(self.name)

    @property
    def report_names(self) -> list[str]:
        return [report.name for report in self.reports]

    @property
    def dimensions(self) -> list[str]:
        """The distinct dimensions across this source's reports."""
        return list(dict.fromkeys(name for r in self.reports for name in r.dimensions))

    @property
    def measures(self) -> list[str]:
        """The distinct additive and non-additive metrics across this source's reports."""
        return list(
            dict.fromkeys(
                n for r in self.reports for n in (*r.metrics, *r.non_additive)
            )
        )

    def native(self, name: str) -> str:
        return self.native_names.get(name, name)

    def native_fields(
        self, report: str, measures: Sequence[str] | None = None
    ) -> list[str]:
        """Return the API names of a report's date, dimensions and `measures` (default: all)."""
        spec = self.report(report)
        allowed = (*spec.metrics, *spec.non_additive)
        if unknown := [name for name in measures or () if name not in allowed]:
            raise ValueError(
                f"unknown metrics {unknown} for {report}; choose from {list(allowed)}"
            )
        return [
            self.native(name)
            for name in ("date", *spec.dimensions, *(measures or allowed))
        ]

    def report(self, name: str) -> Report:
        if name not in self.report_names:
            raise ValueError(
                f"unknown report {name!r} for {self.name}; choose from {self.report_names}"
            )
        return self.reports[self.report_names.index(name)]


class Catalog:
    """A registry of the sources available to a warehouse."""

    def __init__(self, *sources: Source):
        self._sources = {source.name: source for source in sources}

    def __iter__(self) -> Iterator[Source]:
        return iter(self._sources.values())

    @property
    def extras(self) -> list[str]:
        """The declared fields that are not core columns of the fact table."""
        declared = dict.fromkeys(
            name for _, report in self.shapes() for name in report.fields
        )
        return [
            name for name in declared if name not in (*CORE_DIMENSIONS, *CORE_METRICS)
        ]

    def including(self, *sources: Source) -> Catalog:
        """Return a new catalog with `sources` added, replacing any with the same name."""
        return Catalog(*self, *sources)

    def source(self, name: str) -> Source:
        if name not in self._sources:
            raise ValueError(
                f"unknown source {name!r}; choose from {list(self._sources)}"
            )
        return self._sources[name]

    def shapes(
        self, sources: Sequence[str] = (), report: str | None = None
    ) -> list[tuple[Source, Report]]:
        """Return (source, report) pairs, optionally filtered by source and report name."""
        selected = [self.source(name) for name in sources] or list(self)
        return [(s, r) for s in selected for r in s.reports if report in (None, r.name)]


GA4 = Source(
    "ga4",
    lag_days=1,
    name_prefix="GA4 ",
    reports=(
        Report(
            CORE,
            "Exact daily web totals, by campaign.",
            ("campaign",),
            ("sessions", "users", "conversions", "conversion_value"),
        ),
        Report(
            "channels",
            "Sessions by broad channel, such as organic, paid or direct.",
            ("channel",),
            ("sessions", "users", "conversions", "engaged_sessions", "pageviews"),
            reconcile_on="sessions",
        ),
        Report(
            "sources",
            "Sessions by the literal site or tag that sent them.",
            ("traffic_source", "medium"),
            ("sessions", "new_users", "engaged_sessions", "conversions"),
        ),
        Report(
            "landing_pages",
            "Whole sessions credited to the page they began on.",
            ("landing_page", "channel"),
            ("sessions", "users", "new_users", "conversions", "engaged_sessions"),
            reconcile_on="sessions",
        ),
        Report(
            "pages",
            "Every view of every page, wherever the session began.",
            ("page",),
            ("pageviews", "users", "engagement_seconds", "events"),
        ),
        Report(
            "audience",
            "Sessions by kind of device and country.",
            ("device", "country"),
            ("sessions", "users", "conversions", "engaged_sessions"),
            reconcile_on="sessions",
        ),
        Report(
            "visitors",
            "Sessions of first-time and of returning visitors.",
            ("visitor_type",),
            ("sessions", "users", "conversions"),
            reconcile_on="sessions",
        ),
        Report(
            "events",
            "How often each named event happened.",
            ("event",),
            ("events", "conversions", "users"),
        ),
    ),
    # The platform's API names.
    native_names={
        "campaign": "sessionCampaignName",
        "channel": "sessionDefaultChannelGroup",
        "traffic_source": "sessionSource",
        "medium": "sessionMedium",
        "landing_page": "landingPagePlusQueryString",
        "page": "pagePath",
        "device": "deviceCategory",
        "visitor_type": "newVsReturning",
        "event": "eventName",
        "users": "totalUsers",
        "conversions": "keyEvents",
        "conversion_value": "purchaseRevenue",
        "engaged_sessions": "engagedSessions",
        "pageviews": "screenPageViews",
        "new_users": "newUsers",
        "engagement_seconds": "userEngagementDuration",
        "events": "eventCount",
    },
)


def _search_report(name: str, description: str, *dimensions: str, **options) -> Report:
    return Report(
        name,
        description,
        dimensions,
        ("clicks", "impressions"),
        ("ctr", "position"),
        **options,
    )


GSC = Source(
    "gsc",
    lag_days=3,
    name_prefix="",
    reports=(
        _search_report(CORE, "Exact daily search totals of a site."),
        _search_report(
            "queries",
            "Results by search query; anonymised queries are missing.",
            "query",
            tags=("branded",),
            reconcile_on="clicks",
        ),
        _search_report(
            "pages", "Results by page; normally a little above the totals.", "page"
        ),
        _search_report(
            "devices", "Results by kind of device.", "device", reconcile_on="clicks"
        ),
        _search_report(
            "countries", "Results by country.", "country", reconcile_on="clicks"
        ),
    ),
)

YOUTUBE = Source(
    "youtube",
    lag_days=1,
    name_prefix="YouTube ",
    uses_labels=False,
    reports=(
        Report(
            CORE,
            "Daily figures of a video channel.",
            metrics=("views", "likes", "watch_minutes", "subscribers_gained"),
        ),
    ),
    # The platform's API names.
    native_names={
        "date": "day",
        "watch_minutes": "estimatedMinutesWatched",
        "subscribers_gained": "subscribersGained",
    },
)

GOOGLE_ADS = Source(
    "google_ads",
    lag_days=1,
    name_prefix="Google Ads ",
    reports=(
        Report(
            CORE,
            "Daily cost and results of search-ad campaigns.",
            ("campaign_id", "campaign"),
            ("impressions", "clicks", "spend", "conversions", "conversion_value"),
        ),
    ),
    # The platform's API names.
    native_names={
        "date": "segments.date",
        "campaign_id": "campaign.id",
        "campaign": "campaign.name",
        "impressions": "metrics.impressions",
        "clicks": "metrics.clicks",
        "spend": "metrics.cost_micros",
        "conversions": "metrics.conversions",
        "conversion_value": "metrics.conversions_value",
    },
)

META_ADS = Source(
    "meta_ads",
    lag_days=1,
    name_prefix="Meta ",
    reports=(
        Report(
            CORE,
            "Daily cost and results of social-ad campaigns.",
            ("campaign_id", "campaign"),
            ("impressions", "clicks", "spend", "conversions"),
        ),
    ),
    # The platform's API names.
    native_names={
        "date": "date_start",
        "campaign": "campaign_name",
        "conversions": "actions",
    },
)

BUILT_IN = Catalog(GA4, GSC, YOUTUBE, GOOGLE_ADS, META_ADS)
