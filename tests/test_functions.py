import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct

from brandtally.catalog import BUILT_IN
from brandtally.functions.actions import sum_actions
from brandtally.functions.days import days_behind, freshness, freshness_label
from brandtally.functions.parsing import (
    to_decimal_string,
    parse_json,
    to_count,
    to_day,
    to_number,
)
from brandtally.functions.rates import change_pct, rate
from brandtally.functions.text import is_branded, term_index
from brandtally.runtime import local_table
from tests.support import TODAY, march


def evaluate(spark, schema, inputs, function):
    df = local_table(spark, inputs, schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def evaluate_on_text(spark, function, cases):
    return dict(
        zip(cases, evaluate(spark, "text string", zip(cases), function), strict=True)
    )


def test_to_number_parses_strictly(spark):
    valid = {"42": 42, "-3.50": -3.5, "+.5": 0.5, "7.": 7, "1" + "0" * 308: 1e308}
    invalid = [
        "",
        " 1",
        "1\n",
        "1,5",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e5",
        "١",
        None,
    ]
    cases = valid | dict.fromkeys([*invalid, "1.0E-5", "1.5E7", "9.9E999", "9" * 400])
    assert evaluate_on_text(spark, to_number, cases) == cases


def test_to_count_accepts_only_exact_integers(spark):
    cases = {"31.0": 31, "-0": 0, f"12.{'0' * 60}": 12, "9007199254740993": 2**53 + 1}
    cases |= dict.fromkeys(["3.5", "3.0000000000000000001", "1.2E7", "9" * 19, "true"])
    assert evaluate_on_text(spark, to_count, cases) == cases


def test_to_day_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid = [
        "2025-02-30",
        "2025-3-1",
        "2025/03/01",
        "2025-03-01T00:00",
        "20250301",
        "0000-01-01",
    ]
    cases = {"2025-03-01": march(1)} | dict.fromkeys(invalid)
    assert evaluate_on_text(spark, to_day, cases) == cases


def test_parse_json_never_returns_partial_results(spark):
    # Synthetic, deliberately malformed documents.
    invalid = [
        '{"a": [1]',
        '{"a": [1]} x',
        '{"a": 1}',
        "{'a': []}",
        "{},{}",
        "[]",
        "null",
        "",
        None,
    ]
    invalid += [
        "{}]} junk",
        '{}],"x":[1',
        '{},{"a":["m"]}]}',
        '{"a": [01.50]}',
        "{1.50: []}",
    ]
    cases = {'{"a": [1, "x"], "b": 2}': (["1", "x"],), " {} ": (None,)} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate_on_text(
            spark, lambda text: parse_json(text, "struct<a:array<string>>"), cases
        )
        == cases
    )


def test_parse_json_preserves_digits_and_expands_exponents(spark):
    rng = random.Random(0)
    random_decimals = (
        f"{rng.uniform(-1, 1) * 10 ** (n % 14 - 4):.{n % 11}f}" for n in range(2_000)
    )
    decimals = [
        "12.50",
        "12.5",
        "12.0",
        "12345678.5",
        "0.0001",
        "-0",
        "-0.0",
        "9" * 30,
        *random_decimals,
    ]
    numbers = {number: number for number in decimals} | {
        "1.5E7": "15000000",
        "-125e-5": "-0.00125",
        "0.0E+2": "0",
        "30.1e-1": "3.01",
        "1e300": "1" + "0" * 300,
        '"1.5E7"': "1.5E7",
        r'"x\",1.50,\\"': 'x",1.50,\\',
    }
    cases = {
        f'{{"n": {number} , "other": 1.10}}': text for number, text in numbers.items()
    }
    cases |= {f'{{"n":{number}}}': text for number, text in numbers.items()}
    assert (
        evaluate_on_text(
            spark, lambda text: parse_json(text, "map<string,string>")["n"], cases
        )
        == cases
    )


def test_doubles_round_trip_through_decimal_strings(spark):
    values = [
        0.0,
        1e-6,
        -1.2345678912e7,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        None,
    ]
    assert (
        evaluate(
            spark, "x double", zip(values), lambda x: to_number(to_decimal_string(x))
        )
        == values
    )


def reference_rounded_ratio(numerator, denominator, places):
    return float(round(numerator / denominator, places)) if denominator else None


@pytest.mark.parametrize("unit", [1, 100, 10_000])
def test_rate_and_change_pct_round_half_to_even_on_exact_values(spark, unit):
    rng = random.Random(unit)
    divisors_with_ties = [0, 16, 32, 80, 160, 400, 2_000, 20_000, -800, 7, 333]
    pairs = [
        (Fraction(rng.randint(-3_000, 3_000), unit), Fraction(divisor, scale))
        for divisor in 100 * divisors_with_ties
        for scale in (1, unit)
    ]
    doubles = [(float(a), float(b)) for a, b in pairs]
    assert evaluate(spark, "a double, b double", doubles, rate) == [
        reference_rounded_ratio(a, b, 4) for a, b in pairs
    ]
    assert evaluate(spark, "a double, b double", doubles, change_pct) == [
        reference_rounded_ratio(100 * (a - b), b, 1) for a, b in pairs
    ]


def test_rate_handles_large_and_null_counts(spark):
    inputs = [(9 * 10**18, 3 * 10**18), (None, 1), (1, None)]
    assert evaluate(spark, "a bigint, b bigint", inputs, rate) == [3.0, None, None]


def test_is_branded_matches_literal_terms_case_insensitively(spark):
    terms = ["acme", None, "NORTH STAR", "É.x"]
    cases = [
        ("Acme glass", terms, True),
        ("north star glazing", terms, True),
        ("é.x shop", terms, True),
        ("éax or e.x", terms, False),
        (None, terms, False),
        ("anything", [""], True),
        *(("acme", empty_terms, None) for empty_terms in (None, [], [None])),
    ]
    inputs = [case[:2] for case in cases]
    schema = "query string, terms array<string>"
    actual = evaluate(
        spark,
        schema,
        inputs,
        lambda query, brand_terms: is_branded(query, term_index(brand_terms)),
    )
    assert actual == [expected for *_, expected in cases]


def test_is_branded_matches_brute_force_on_large_term_list(spark):
    def random_text(min_length, max_length):
        return "".join(
            rng.choices("abAB .*[\\(|$\né😀", k=rng.randint(min_length, max_length))
        )

    rng = random.Random(0)
    terms = [
        *(random_text(4, 9) for _ in range(990)),
        "😀😀",
        "(?s)",
        "ÉÉÉ",
        ".*.",
        None,
    ]
    queries = [
        *(random_text(0, 30) for _ in range(2_000)),
        "x" * 200_000 + terms[0],
        *terms,
    ]
    site_df = local_table(spark, [(1, terms)], "site int, terms array<string>")
    site_df = site_df.withColumn("terms", term_index(col("terms")))
    unindexed_terms, buckets = site_df.first().terms
    assert unindexed_terms == ["😀😀"] and max(map(len, buckets)) < 20

    queries_df = local_table(
        spark, enumerate(queries), "n int, query string"
    ).selectExpr("*", "1 site")
    tagged_df = queries_df.join(site_df, "site").select(
        "n", is_branded(col("query"), col("terms"))
    )
    actual = [tag for _, tag in sorted(tagged_df.collect())]
    lowercase_terms = [term.lower() for term in terms if term]
    assert actual == [
        any(term in (query or "").lower() for term in lowercase_terms)
        for query in queries
    ]
    assert 200 < sum(actual[:2_000]) < 1_800


@pytest.mark.parametrize(
    ("wanted", "total"), [(None, 5.5), ([], 5.5), (["link_click"], 70)]
)
def test_sum_actions_totals_conversion_actions(spark, wanted, total):
    actions = [("purchase", "4"), ("purchase", "1.5"), ("Lead", "9"), ("lead", "n/a")]
    inputs = [[[*actions, ("link_click", "70"), None]], [[]], [None]]
    schema = "actions array<struct<action_type: string, value: string>>"
    assert evaluate(spark, schema, inputs, lambda a: sum_actions(a, wanted)) == [
        total,
        0,
        0,
    ]


def test_freshness_accounts_for_source_lag(spark):
    def build_freshness_struct(source, latest_date):
        delay_days = days_behind(source, latest_date, TODAY, BUILT_IN)
        return struct(delay_days, freshness(delay_days), freshness_label(delay_days))

    inputs = [
        ("gsc", march(27)),
        ("ga4", march(27)),
        ("other", march(31)),
        ("ga4", None),
    ]
    assert evaluate(
        spark, "source string, latest date", inputs, build_freshness_struct
    ) == [
        (0, "current", "current"),
        (2, "stale", "2 day(s) behind expected"),
        (0, "current", "current"),
        (None, "no_data", "no data yet"),
    ]
