import json
from collections import defaultdict

import pytest

from brandtally.dates import PRESETS, resolve_range
from brandtally.plans.saved_exports import SavedExport, refresh_exports
from brandtally.queries import exports as export_jobs
from brandtally.queries.agency import CATALOG
from tests.support import TODAY, assert_rows_equal, with_read_counter, rows


@pytest.fixture
def refresh(warehouse, make):
    facts = make.facts(
        *({"clicks": n, "extras": {"ctr": "0.5"}} for n in (1, 2)), source="gsc"
    )

    def run(*exports, **options):
        return refresh_exports(
            lambda *_: facts, warehouse.exports, exports, TODAY, **options
        )

    return run


def test_fields_determine_grain_and_column_order(refresh):
    results = refresh(
        SavedExport("stored rate groups", ("clicks", "ctr")),
        SavedExport("not merged", ("source",)),
        SavedExport("nothing to add", ("clicks", "views"), sources=("elsewhere",)),
    )
    assert [rows(result.written.read()) for result in results] == [
        [(3, "0.5")],
        [("gsc",), ("gsc",)],
        [(None, None)],
    ]


def test_invalid_definition_reports_error_without_failing_other_exports(refresh):
    *failed, succeeded = refresh(
        SavedExport("a", ()),
        SavedExport("b", ("sesions", None)),
        SavedExport("c", ("clicks",), date_preset="last_14d"),
        SavedExport("d", ("clicks",)),
    )
    assert succeeded.written and not any(result.written for result in failed)
    for result, reason in zip(
        failed, ["at least one", "sesions", "last_14d"], strict=True
    ):
        assert reason in result.error


@pytest.mark.parametrize(
    "unmerged", [(), ("date", "page")], ids=["summed", "with unmerged rows"]
)
def test_exports_of_same_report_scan_facts_once(tables, warehouse, unmerged):
    grains = [
        ("page",),
        ("date", "source"),
        (),
        ("account_id", "position"),
        ("account_name",),
    ]
    valid = [
        SavedExport(
            f"{n}-{preset}", (*grain, "clicks", "pageviews"), sources, "pages", preset
        )
        for n, grain in enumerate(grains)
        for sources, preset in ((("ga4",), "last_7d"), (("gsc", "ga4"), "last_month"))
    ]
    invalid = SavedExport("bad", ("clicks", "sesions"), report="pages")
    last = SavedExport("last", unmerged or ("users",), ("gsc",), "pages")
    facts, rows_read = with_read_counter(tables["daily_facts"])

    def run_exports(*exports):
        results = refresh_exports(lambda *_: facts, warehouse.exports, exports, TODAY)
        return [result.error or rows(result.written.read()) for result in results]

    batched = run_exports(invalid, *valid, last)
    assert rows_read.value == tables["daily_facts"].count() and "sesions" in batched[0]
    assert batched[1::3] + batched[-1:] == [
        run_exports(e)[0] for e in (*valid[::3], last)
    ]


def test_sum_overflow_does_not_fail_other_exports(make, warehouse):
    facts = make.facts(*[{"clicks": 2**62, "users": 1}] * 2)
    exports = [SavedExport(name, (name,)) for name in ("clicks", "users")]
    failed, succeeded = refresh_exports(
        lambda *_: facts, warehouse.exports, exports, TODAY
    )
    assert "overflow" in failed.error and rows(succeeded.written.read()) == [(2,)]


def test_exports_can_be_filtered_by_name_or_loaded_source(refresh):
    exports = [SavedExport(name, ("clicks",), (name,)) for name in ("ga4", "gsc")]
    exports.append(SavedExport("all", ("clicks",)))
    assert [r.export.name for r in refresh(*exports, name="ga4")] == ["ga4"]
    assert [r.export.name for r in refresh(*exports, loaded=["gsc"])] == ["gsc", "all"]
    with pytest.raises(ValueError, match="unknown export"):
        refresh(*exports, name="other")


def test_later_export_overwrites_earlier_with_same_filename(refresh, warehouse):
    _, last = refresh(
        SavedExport("x", ("date",)), SavedExport("y", ("clicks",), filename="x.csv")
    )
    assert warehouse.exports.current_folder("x.csv") == last.written.folder


def test_exported_files_match_brute_force(spark, tables):
    facts = [
        row.asDict() | json.loads(row.extras) for row in tables["daily_facts"].collect()
    ]
    additive_metrics = {
        name for _, report in CATALOG.shapes() for name in report.metrics
    }
    known_fields = {key for fact in facts for key in fact}

    def compute_expected_summary(export):
        if export.date_preset not in PRESETS or not known_fields.issuperset(
            export.field_names
        ):
            return export.export_id, False, None, None, None, None
        dates = resolve_range(TODAY, export.date_preset)
        groups = defaultdict(list)
        metrics = [name for name in export.field_names if name in additive_metrics]
        for row_index, fact in enumerate(facts):
            if (fact["report"] or "core") != export.report:
                continue
            if fact["source"] in (export.sources or [fact["source"]]):
                if dates.start <= fact["date"] <= dates.end:
                    key = tuple(
                        fact.get(name)
                        for name in export.field_names
                        if name not in metrics
                    )
                    groups[key if metrics else row_index] += [
                        fact.get(name) for name in metrics
                    ]
        cells = [
            float(v)
            for values in groups.values()
            for v in values
            if v not in (None, "n/a")
        ]
        name = export.filename or f"{export.name}.csv"
        header = ",".join(export.field_names)
        return (
            export.export_id,
            True,
            name,
            header,
            len(groups),
            sum(cells) if cells else None,
        )

    expected = map(compute_expected_summary, tables["saved_exports"].collect())
    assert_rows_equal(
        export_jobs.refresh_exports(spark, tables.folder).collect(), expected
    )
