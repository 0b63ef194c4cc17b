"""Unit tests for the column functions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir import DEFAULT_RULES, Rules
from comptoir.functions import codes, dates, numbers, text
from comptoir.session import configured
from tests.support import create_dataframe

MARCH_10 = date(2024, 3, 10)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of a dictionary to its value."""

    def assert_mapping(column_fn, expected, data_type="string"):
        df = create_dataframe(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_mapping


@pytest.mark.parametrize(
    ("zone", "ansi"), [("UTC", "true"), ("America/Sao_Paulo", "false")]
)
def test_parse_date_handles_mixed_formats(spark, check, zone, ansi):
    valid = [
        "2024-03-10",
        "03/10/2024",
        "3/10/2024",
        "Mar 10 2024",
        "MAR 10 2024",
        "20240310",
        "march 10, 2024",
    ]
    valid += ["10 Mar 2024", "2024-03-10 23:59:59", "\xa02024-03-10\t"]
    invalid = [
        "2025-02-30",
        "2024-3-10",
        "13/13/2024",
        "Mar 10, 2024",
        "March 10 2024",
        "2024-03-10 24:00:00",
    ]
    invalid += [
        "2024-03-10T10:00:00",
        "0000-01-01",
        "+2024-03-10",
        "٢٠٢٤-٠٣-١٠",
        "3/10/24",
        "",
        " ",
        None,
    ]
    expected = dict.fromkeys(valid, MARCH_10) | dict.fromkeys(invalid)
    expected |= {
        "13/02/2024": date(2024, 2, 13),
        "2018-11-04": date(2018, 11, 4),
        "1582-10-10": date(1582, 10, 10),
    }
    with configured(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        check(lambda value: dates.parse_date(value, dates.MIXED_FORMATS), expected)


def test_parse_date_defaults_to_iso_format(check):
    check(
        dates.parse_date,
        {" 2024-03-10": MARCH_10, "03/10/2024": None, "2024-03-10 10:00:00": None},
    )


def test_elapsed_days_clamps_to_zero_and_propagates_nulls(check):
    expected = {date(2024, 3, 14): 4, MARCH_10: 0, date(2024, 3, 1): 0, None: None}
    check(lambda end: dates.elapsed_days(F.lit(MARCH_10), end), expected, "date")


def test_parse_number(check):
    expected = {
        "2": 2,
        " +02.50 ": Decimal("2.5"),
        "-1": -1,
        "9999999.9999": Decimal("9999999.9999"),
    }
    invalid = ["1,5", "1e3", ".5", "5.", "1.00001", "10000000", "NaN", "deux", "", None]
    check(numbers.parse_number, expected | dict.fromkeys(invalid))


def test_percentages_round_half_up(check):
    expected = {32: Decimal("3.13"), 3: Decimal("33.33"), 1: 100, 0: None}
    check(lambda total: numbers.percentage(F.lit(1), total), expected, "bigint")


def test_title_case_treats_non_letters_as_word_boundaries(check):
    samples = [
        "huile d'olive",
        "H&M maroc",
        "el-idrissi",
        "3rd",
        "ÉPICERIE  fine",
        "jeux d'éveil",
        "a\nb",
        "中a",
        "",
    ]
    check(
        text.title_case, {sample: sample.title() for sample in samples} | {None: None}
    )


@pytest.mark.parametrize("icu", ["true", "false"])
def test_title_case_is_consistent_with_and_without_punctuation(spark, icu):
    df = create_dataframe(
        spark,
        "value string",
        [(f" {char}{char}a  A{char} {char}",) for char in map(chr, range(0x180))],
    )
    plain = text.title_case("value")
    punctuated = text.title_case(F.concat("value", F.lit("!")))
    with configured(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        assert (
            df.filter(~F.concat(plain, F.lit("!")).eqNullSafe(punctuated)).collect()
            == []
        )


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    check(
        text.strip,
        {
            text.WHITESPACE + "à b" + text.WHITESPACE: "à b",
            "\u200bx": "\u200bx",
            "\xa0": "",
        },
    )


def test_parse_flag(check):
    check(
        text.parse_flag,
        {"True": True, " TRUE ": True, "1": False, "oui": False, None: False},
    )


def test_statuses_are_case_sensitive(check):
    expected = {
        "DONE": "livré",
        " KO ": "annulé",
        "OK": "en_cours",
        "retourne": "retourné",
    }
    check(
        codes.standard_status,
        expected | dict.fromkeys(["done", "Livré", "", None], "inconnu"),
    )


def test_gender_codes_are_standardized(check):
    check(
        codes.standard_gender,
        {
            " H ": "m",
            "1": "m",
            "Female": "f",
            "0": "f",
            "x": "inconnu",
            None: "inconnu",
        },
    )


def test_age_band_upper_bounds_are_inclusive(check):
    expected = {
        16: "<18",
        18: "<18",
        19: "18-24",
        25: "18-24",
        26: "25-34",
        65: "55-64",
        66: "65+",
        None: "inconnu",
    }
    check(codes.age_band, expected, "int")


def test_email_and_phone_validation(check):
    # The email addresses and phone numbers are synthetic.
    malformed = [
        "a@b",
        "x@",
        "x@.com",
        " a@b.example",
        "a@b.example\n",
        "é@b.example",
        "",
    ]
    check(
        codes.valid_email,
        {"A.b+c@b.example": "A.b+c@b.example"} | dict.fromkeys(malformed),
    )
    check(
        codes.valid_phone,
        {
            "+00 (12) 34-56.7": "001234567",
            "12345678": None,
            "000 000 000": None,
            None: None,
        },
    )


def test_segment_thresholds_are_inclusive(check):
    expected = {
        15_000: "Gold",
        14_999: "Silver",
        5_000: "Silver",
        4_999: "Bronze",
        None: "Bronze",
    }
    check(lambda revenue: codes.segment(revenue, DEFAULT_RULES), expected, "int")


@pytest.mark.parametrize(
    "change", [{"calendar_end": date(2019, 1, 1)}, {"gold_from": 1}]
)
def test_inconsistent_rules_raise_value_error(change):
    with pytest.raises(ValueError):
        Rules(**change)
