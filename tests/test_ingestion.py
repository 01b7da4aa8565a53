import json

import pytest

from brandtally.dates import DateRange
from brandtally.operators import validation
from brandtally.operators.load_checks import overflow_loss, restatement_diff
from brandtally.operators.validation import accepted, validate_records, rejected
from brandtally.plans.loading import RejectedInputError
from brandtally.queries import ingestion
from brandtally.queries.sql import statement_for
from brandtally.sources.connector_lines import NOT_AN_OBJECT, validate_lines
from brandtally.sources.layouts import LAYOUTS, SocialAdsLayout
from brandtally.sources.pages import UNREADABLE_PAGE, validate_pages, get_load_pages
from tests.payloads import line, search_page, web_page
from tests.support import TODAY, march, rows, connect_duckdb


@pytest.fixture
def landed(make):
    def build_pages(*payloads, report="core"):
        pages = [
            {"page_no": page_no, "payload": text}
            for page_no, text in enumerate(payloads)
        ]
        return get_load_pages(
            make.loads({"report": report}), make.pages(*pages, *pages)
        )

    return build_pages


def test_web_pages_are_parsed_using_per_page_headers(make, landed):
    pages_df = landed(
        web_page(
            ["date", "deviceCategory", "country"],
            ["sessions", "engagedSessions"],
            (["20250301", "mobile", " Côte\n"], ["120", "80"]),
            (["20250301", "mobile", "(other)"], ["999", "9"]),
        ),
        web_page(
            ["country", "date"],
            ["totalUsers", "sessions"],
            (["", "20250302"], ["5", "31.0"]),
        ),
        web_page(
            ["date"], ["sessions", "sessions", "totalUsers"], (["20250303"], ["1", "2"])
        ),
        json.dumps({"dimensionHeaders": [], "metricHeaders": []}),
        report="audience",
    )
    validated_df = validate_pages(
        pages_df, LAYOUTS["ga4"], make.settings({"label": ""})
    )
    first_extras = {"device": "mobile", "country": " Côte\n", "engaged_sessions": "80"}
    columns = ("date", "account_name", "sessions", "users", "extras", "reject_reason")
    assert rows(validated_df, *columns) == [
        (march(1), "GA4 a", 120, None, first_extras, None),
        (march(2), "GA4 a", 31, 5, {"country": ""}, None),
        (march(3), "GA4 a", 1, None, {}, None),
    ]


def test_invalid_records_are_rejected_individually(landed):
    page = search_page(
        *((TODAY, clicks) for clicks in (1, 1, 3.5, "n/a")),
        ("2025-02-30", 1),
        (march(31), 1),
        (1,),
    )
    validated_df = validate_pages(landed(page), LAYOUTS["gsc"])
    assert rows(accepted(validated_df), "clicks", "raw") == [(1, None), (1, None)]
    assert rows(rejected(validated_df).groupBy("reject_reason", "origin").count()) == [
        ("clicks is not a whole number", "load 1, account a, page 0", 2),
        (validation.INVALID_DATE, "load 1, account a, page 0", 2),
        (validation.OUT_OF_RANGE, "load 1, account a, page 0", 1),
    ]


@pytest.mark.parametrize("source", LAYOUTS)
def test_malformed_pages_are_rejected_with_raw_payload(landed, source):
    # Synthetic, deliberately malformed pages.
    payloads = ["", "<html>busy</html>", "[1]", '{"rows": 5}', '{"rows": [', None]
    validated_df = validate_pages(landed(*payloads), LAYOUTS[source])
    assert rows(validated_df, "reject_reason", "raw") == [
        (UNREADABLE_PAGE, text) for text in payloads
    ]


@pytest.mark.parametrize("source", LAYOUTS)
def test_error_response_is_not_treated_as_empty_page(landed, source):
    headers = dict.fromkeys(
        ["dimensionHeaders", "metricHeaders", "columnHeaders", "rows"], []
    )
    responses = [
        {"error": {"code": 429}},
        {"error": None},
        headers | {"error": "quota"},
    ]
    validated_df = validate_pages(landed(*map(json.dumps, responses)), LAYOUTS[source])
    assert rows(validated_df, "reject_reason") == [(UNREADABLE_PAGE,)] * 3


def test_search_page_is_accepted_when_empty_or_error_accompanies_rows(landed):
    partial_response = json.loads(search_page((TODAY, "error", 1))) | {
        "error": "partial"
    }
    pages_df = landed(
        "{}", '{"note": {"error": 1}}', json.dumps(partial_response), report="queries"
    )
    assert rows(
        validate_pages(pages_df, LAYOUTS["gsc"]), "clicks", "reject_reason"
    ) == [(1, None)]


def test_search_queries_are_tagged_only_for_sites_with_brand_terms(make):
    page = search_page((TODAY, "ACME shop", 1), (TODAY, "shop", 2), (TODAY, None, 3))
    pages_df = make.pages({"payload": page}, {"payload": page, "account_id": "b"})
    settings_df = make.settings(
        {"source": "gsc", "label": "Acme", "brand_terms": ["Acme"]},
        {
            "source": "ga4",
            "account_id": "b",
            "label": "Other source",
            "brand_terms": ["shop"],
        },
    )
    loads_df = make.loads({"report": "queries"})
    validated_df = validate_pages(
        get_load_pages(loads_df, pages_df), LAYOUTS["gsc"], settings_df
    )
    assert rows(validated_df, "account_name", "clicks", "extras.branded") == [
        ("Acme", 1, "true"),
        ("Acme", 2, "false"),
        ("Acme", 3, "false"),
        *(("b", clicks, None) for clicks in (1, 2, 3)),
    ]


def test_video_rows_ignore_labels_and_keep_negative_values(make, landed):
    headers = [{"name": name} for name in ("subscribersGained", "day", "views")]
    page = json.dumps({"columnHeaders": headers, "rows": [[-2, "2025-03-30", 500]]})
    settings_df = make.settings({"source": "youtube", "label": "Acme"})
    validated_df = validate_pages(landed(page), LAYOUTS["youtube"], settings_df)
    assert rows(validated_df, "account_name", "date", "extras") == [
        ("YouTube a", TODAY, {"views": "500", "subscribers_gained": "-2"})
    ]


def test_search_ad_cost_micros_is_converted_to_spend(landed):
    costs = [12_500_000, 1, 98_765_432_101_234, None, "free"]
    base_record = {"segments.date": "2025-03-30"}
    page = [
        base_record | {"campaign.id": n, "metrics.cost_micros": cost}
        for n, cost in enumerate(costs)
    ]
    validated_df = validate_pages(landed(json.dumps(page)), LAYOUTS["google_ads"])
    assert rows(validated_df, "campaign_id", "spend", "reject_reason") == [
        ("0", 12.5, None),
        ("1", 1e-6, None),
        ("2", 98_765_432.101234, None),
        ("3", None, None),
        ("4", None, "spend is not a number"),
    ]


@pytest.mark.parametrize(
    ("action_types", "expected"), [(None, 4), (["link_click"], 70)]
)
def test_social_ad_conversions_are_derived_from_actions(landed, action_types, expected):
    values = {"purchase": "4", "link_click": 70}
    actions = [
        {"action_type": action_type, "value": value}
        for action_type, value in values.items()
    ]
    base_record = {"date_start": "2025-03-30"}
    page = json.dumps(
        [base_record | {"spend": "1.50", "actions": actions}, base_record]
    )
    validated_df = validate_pages(landed(page), SocialAdsLayout(action_types))
    assert rows(validated_df, "account_name", "spend", "conversions") == [
        ("Meta a", 1.5, expected),
        ("Meta a", None, 0),
    ]


def test_overflow_loss_counts_invalid_records(landed):
    records = [(["20250301"], ["7"]), (["someday"], ["2.5"]), (["(other)"], ["40"])]
    loss_df = overflow_loss(landed(web_page(["date"], ["sessions"], *records), "{"))
    assert rows(loss_df) == [(1, "a", "core", 2, 1, 7, 40)]


def test_validate_lines_assigns_expected_reject_reasons(make):
    # Synthetic lines, most of them deliberately malformed.
    expected = {
        line(clicks=31.0, sessions="42", spend="-1.5", source=None, note=[1]): None,
        line(source="mailer", spend=0.00001, account_id=""): None,
        line(source="MAILER"): validation.SOURCE_MISMATCH,
        line(date="30/03/2025"): validation.INVALID_DATE,
        line(date="2025-03-01"): validation.OUT_OF_RANGE,
        line(account_id=None): validation.MISSING_ACCOUNT_ID,
        line(users=True): "users is not a whole number",
        line(spend="1,5"): "spend is not a number",
        line(spend=1e300, clicks=1.5e17): None,
        line(clicks="1.5E7"): "clicks is not a whole number",
        line(spend="1.5E7"): "spend is not a number",
        line(clicks="3.0000000000000000001"): "clicks is not a whole number",
        line(clicks=7).replace(
            "7", "3.0000000000000000001"
        ): "clicks is not a whole number",
        **dict.fromkeys([line() + "]} junk", line() + '],"x":[1'], NOT_AN_OBJECT),
        **dict.fromkeys([None, "", "[1,2]", line()[:-1], f"[{line()}]"], NOT_AN_OBJECT),
    }
    validated_df = validate_lines(
        make.lines(*expected), DateRange(march(2), TODAY)
    ).orderBy("line_id")
    assert [(row.reject_reason, row.raw) for row in validated_df.collect()] == [
        (reason, reason and text) for text, reason in expected.items()
    ]


def test_validate_lines_uses_report_column_and_keeps_unknown_keys_as_extras(make):
    text = line(
        account_id=123, campaign_id=456, report="weekly", sends=10, note=None, on=True
    )
    (row,) = validate_lines(make.lines(text, report="links")).collect()
    assert (row.report, row.account_id, row.campaign_id) == ("links", "123", "456")
    assert (row.account_name, row.clicks) == ("", None)
    assert row.extras == {"sends": "10", "note": None, "on": "true"}


def test_validate_lines_preserves_number_formatting(make):
    text = line(note=12345678.5, position=7).replace(": 7", ": 12.50")
    (row,) = validate_lines(make.lines(text)).collect()
    assert row.extras == {"note": "12345678.5", "position": "12.50"}


def test_validate_lines_preserves_nested_values(make):
    nested = [
        '{"p":12.50}',
        '[1.10,"1.10",{"q":[1e-05,-0.0]},7,null]',
        '{"text":"a,1.50"}',
    ]
    validated_df = validate_lines(
        make.lines(*(line(note=7, spend=1e-5).replace("7", n) for n in nested))
    )
    assert rows(validated_df, "line_id", "extras.note", "spend") == [
        (line_id, value, 1e-5) for line_id, value in enumerate(nested, start=1)
    ]


def test_validate_records_accepts_very_large_and_small_doubles(make):
    values = {"date": TODAY, "account_id": 1, "clicks": 3e10, "spend": 1e-7}
    records_df = make.table(
        "date date, account_id int, clicks double, spend double", [values]
    )
    assert rows(validate_records(records_df, "mailer", "core"), "clicks", "spend") == [
        (3 * 10**10, 1e-7)
    ]


def test_validate_records_supports_arbitrary_schemas(make):
    records_df = make.table(
        "date date, account_id int, source string, clicks double, `odd.name` string",
        [{"clicks": 2.0, "odd.name": "x"}, {"clicks": 2.5}, {"source": "gsc"}],
        date=TODAY,
        account_id=int,
    )
    validated_df = validate_records(records_df, "mailer", "core")
    assert rows(validated_df, "account_id", "clicks", "extras", "reject_reason") == [
        ("1", 2, {"odd.name": "x"}, None),
        ("2", None, {}, "clicks is not a whole number"),
        ("3", None, {}, validation.SOURCE_MISMATCH),
    ]


def test_restatement_diff_matches_null_keys_and_ignores_float_noise(make):
    old_df = make.facts(
        {"spend": 0.1},
        {"spend": 0.2},
        {"campaign_id": "gone"},
        {"campaign_id": "blank", "spend": 0.0},
    )
    new_df = make.facts(
        {"spend": 0.3}, {"campaign_id": "new"}, {"campaign_id": "blank"}
    )
    assert rows(restatement_diff(old_df, new_df, ["campaign_id"], ["spend"])) == [
        ("blank", "restated", 0.0, None),
        ("gone", "removed", None, None),
        ("new", "added", None, None),
    ]


def test_validate_rows_accepts_same_lines_as_normalize_rows(spark, tables):
    validated_rows = ingestion.validate_rows(spark, tables.folder).collect()
    normalized_rows = (
        connect_duckdb(tables.folder)
        .sql(statement_for(ingestion.normalize_rows))
        .fetchall()
    )
    assert len(validated_rows) == tables["connector_rows"].count()
    assert {row.line_id for row in validated_rows if row.valid} == {
        row[0] for row in normalized_rows
    }
    assert all(bool(row.reject_reason) != row.valid for row in validated_rows)
    with pytest.raises(RejectedInputError):
        ingestion.validate_rows(spark, tables.folder, strict=True)


def test_dry_run_accounts_for_every_web_record(spark, tables):
    summary = (
        ingestion.load_rejections(spark, tables.folder)
        .filter("source = 'ga4'")
        .collect()
    )
    loss = connect_duckdb(tables.folder).sql(statement_for(ingestion.other_bucket_loss))
    expected_count = sum(
        row[loss.columns.index("kept_records")] for row in loss.fetchall()
    )
    assert (
        sum(row.records for row in summary if row.reject_reason != UNREADABLE_PAGE)
        == expected_count
    )
