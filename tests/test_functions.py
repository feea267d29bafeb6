from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallywright.functions import arithmetic, dates, formatting, labels, parsing, text
from tallywright.functions.literals import literal
from tests.builders import make_df


def evaluate(spark, expression, inputs, schema="x STRING"):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0] for row in make_df(spark, schema, rows).selectExpr(expression).collect()
    ]


# The malformed values below are synthetic test data.
PARSER_CASES = {
    parsing.integer: (
        {" +07 ": 7, "-2147483648": -(2**31)},
        ["2147483648", "1.0", "1e3", "7\n", "\t7", "١٢"],
    ),
    parsing.money: (
        {
            " 12 ": Decimal("12.00"),
            "0.005": Decimal("0.01"),
            "-0.005": Decimal("-0.01"),
        },
        ["1.", ".5", "1e3", "$1", "1,000", "9999999999.995", "NaN"],
    ),
    parsing.currency: (
        {"$1,234.50": Decimal("1234.50"), "-$3": Decimal("-3.00")},
        ["$", "N/C", "(3.00)"],
    ),
    parsing.rate: ({"0.08875": Decimal("0.088750")}, ["7%", "1000"]),
    parsing.real: ({"1.5E-3": 0.0015}, ["Infinity", "1.5d"]),
    parsing.grade: ({" k ": 0, "12": 12}, ["UG"]),
    parsing.iso_date: (
        {" 2024-02-29 ": date(2024, 2, 29)},
        ["2026-02-29", "2026", "2026-1-5", "2026-01-05 x", "0000-01-01"],
    ),
    parsing.compact_date: (
        {"20260105": date(2026, 1, 5)},
        ["20261305", "2026015", "202601050"],
    ),
    parsing.us_date: (
        {"4/2/2026": date(2026, 4, 2), "04/02/2026": date(2026, 4, 2)},
        ["13/1/2026", "4/2/26"],
    ),
    parsing.iso_timestamp: (
        {"2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30)},
        ["2026-01-05 10:00:00", "2026-01-05T24:00:00", "2026-01-05T10:00:00Z"],
    ),
    parsing.us_timestamp: (
        {
            "1/5/2026 12:05 AM": datetime(2026, 1, 5, 0, 5),
            " 12/5/2026 12:05 PM": datetime(2026, 12, 5, 12, 5),
            "3/8/2026 2:30 AM": datetime(2026, 3, 8, 2, 30),
            "01/05/2026 03:42 PM": datetime(2026, 1, 5, 15, 42),
        },
        ["1/5/2026 13:00 PM", "1/5/2026 0:30 AM", "1/5/2026 3:60 PM", "still open"],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_accept_only_their_own_format(spark, configure, reader, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases, invalid_inputs = PARSER_CASES[reader]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None, "", " "])}
    assert (
        dict(zip(expected, evaluate(spark, reader("x"), expected), strict=True))
        == expected
    )


def test_short_integers_are_parsed_as_strictly_as_long_ones(spark):
    # The malformed values below are synthetic test data.
    expected = {"0": 0, "9": 9, "-0": 0, "-9": -9, "+1": 1, "1 ": 1}
    expected |= dict.fromkeys(["/", ":", "-", "-:", "1\t", "١"])
    assert evaluate(spark, parsing.integer("x"), expected) == list(expected.values())


def test_flag_parses_to_nullable_boolean(spark):
    inputs = [" TRUE ", "t", "1", "yes", "", None]
    assert evaluate(spark, parsing.flag("x"), inputs) == [
        True,
        True,
        True,
        False,
        False,
        None,
    ]


def test_sql_literals_round_trip(spark):
    inputs = [
        "it's",
        "back\\slash\\",
        "100\\%",
        "${spark.app.name}",
        "Café\n",
        None,
        True,
        -3,
        0.1,
        1e-12,
    ]
    inputs += [Decimal("0.000001"), date(2026, 1, 5)]
    assert list(spark.range(1).selectExpr(*map(literal, inputs)).first()) == inputs


def test_codes_are_normalized(spark):
    codes = {
        "j111": "J11.1",
        " J11.1 ": "J11.1",
        "i10": "I10",
        "ICD10": "ICD.10",
        " ": None,
        None: None,
    }
    assert evaluate(spark, text.normalize_diagnosis_code("x"), codes) == list(
        codes.values()
    )
    assert evaluate(spark, text.pad_sku("x"), [" 42 ", "123456789", ""]) == [
        "00000042",
        "12345678",
        "00000000",
    ]
    assert evaluate(spark, text.alphanumeric_key("x"), ["kv-37 ß/4j"]) == ["KV374J"]


def test_stable_ids_do_not_change(spark):
    id_expr = text.stable_id("'Cash vs. bank'", "x", "DATE '2026-04-12'")
    assert evaluate(spark, id_expr, ["S101", None]) == ["12dc26f78bcd", None]


def test_week_and_season_boundaries(spark):
    sunday = [date(2026, 4, 12)]
    assert evaluate(spark, dates.week_start_monday("x"), sunday, "x DATE") == [
        date(2026, 4, 6)
    ]
    assert (
        evaluate(
            spark, dates.week_start_sunday("x"), [*sunday, date(2026, 4, 18)], "x DATE"
        )
        == sunday * 2
    )
    weeks = [date(2025, 9, 21), date(2025, 9, 28), date(2026, 9, 27)]
    assert evaluate(spark, dates.season_start_year("x"), weeks, "x DATE") == [
        2024,
        2025,
        2025,
    ]
    week_starts = evaluate(
        spark, dates.epiweek_start("x"), [202440, 202501, 202553, 202601], "x INT"
    )
    assert week_starts == [
        date(2024, 9, 29),
        date(2024, 12, 29),
        date(2025, 12, 28),
        date(2026, 1, 4),
    ]


def test_month_day_resolves_to_latest_date_on_or_before_anchor(spark):
    cases = {
        ("1231", date(2027, 1, 4)): date(2026, 12, 31),
        ("0104", date(2027, 1, 4)): date(2027, 1, 4),
        ("0229", date(2025, 3, 1)): date(2024, 2, 29),
        ("0229", date(2026, 3, 1)): None,
        ("1301", date(2026, 3, 1)): None,
        ("0101", None): None,
    }
    assert evaluate(
        spark, dates.latest_month_day("x", "y"), cases, "x STRING, y DATE"
    ) == list(cases.values())


def test_business_days_match_brute_force_count(spark):
    days = [date(1969, 12, 25) + timedelta(offset) for offset in range(22)]
    date_ranges = [(start, end) for start in days for end in days]
    expected = [
        sum(start < day <= end and day.weekday() < 5 for day in days)
        for start, end in date_ranges
    ]
    assert (
        evaluate(
            spark, dates.business_days_after("x", "y"), date_ranges, "x DATE, y DATE"
        )
        == expected
    )


def test_ratio_rounds_half_away_from_zero_and_is_null_for_zero_denominator(spark):
    ratios = evaluate(
        spark,
        arithmetic.rounded_ratio("x", "y"),
        [(1, 32), (-1, 32), (1, 0)],
        "x BIGINT, y BIGINT",
    )
    assert ratios == [Decimal("0.0313"), Decimal("-0.0313"), None]


def test_totals_are_exact_beyond_double_precision(spark):
    amounts = [Decimal("999999999999999.99"), Decimal("0.02"), None]
    assert evaluate(spark, arithmetic.total("x"), amounts, "x DECIMAL(18,2)") == [
        Decimal("1000000000000000.01")
    ]


def test_bucketize_assigns_default_label_to_null(spark):
    assert evaluate(
        spark, labels.bucketize("x", {"low": 5}, "high"), [4, 5, None], "x INT"
    ) == ["low", "high", "high"]


def test_template_formats_fields_and_replaces_nulls_with_placeholder(spark):
    message_expr = formatting.format_template(
        "{x:money} on {y:date} is {x / 10000:percent}"
    )
    rows = [(Decimal("-1234.5"), date(2026, 1, 5)), (None, None)]
    assert evaluate(spark, message_expr, rows, "x DECIMAL(12,2), y DATE") == [
        "$-1,234.50 on Jan 5 is -12.35%",
        "(not recorded) on (not recorded) is (not recorded)",
    ]
