"""All names, addresses, phone numbers and tax IDs in these tests are fake."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.functions import identity, keys, numbers, temporal, text
from larder.session import create_local_df
from tests.support import evaluate


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_null_markers_become_null_regardless_of_case_and_padding(spark):
    markers = dict.fromkeys(
        [None, "", "  ", "NULL", " None ", "NaN", "na", "N/A", "--", "???"]
    )
    assert_expression_results(
        spark,
        text.without_null_markers("v"),
        {**markers, " nada ": "nada", "?": "?", "null\n": "null\n"},
    )


def test_clean_text_collapses_ascii_whitespace_only(spark):
    cases = {
        " José \t da\nSilva ": "José da Silva",
        "\tAna": " Ana",
        "a b": "a b",
        " n/a ": None,
    }
    assert_expression_results(spark, text.clean_text("v"), cases)


def test_slugify(spark):
    cases = {
        " Cartão CRÉDITO ": "cartao_credito",
        "a  b": "a__b",
        "Ñandú 🍕": "ñandu_🍕",
        "é": "é",
        "N/A": None,
        "Ná": None,
        "NULL": "null",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.slugify("v"), cases)


def test_map_synonyms_preserves_unmapped_values(spark):
    mapped = text.map_synonyms(F.col("v"), {"face": "facebook", "999": None})
    assert_expression_results(
        spark, mapped, {"face": "facebook", "999": None, "site": "site", None: None}
    )


def test_parse_flag(spark):
    cases = {
        "Sim": True,
        " T ": True,
        "1": True,
        "nao": False,
        "0": False,
        "não": None,
        "maybe": None,
        None: None,
    }
    assert_expression_results(spark, text.parse_flag("v"), cases)


def test_upper_letters_normalizes_state_codes(spark):
    assert_expression_results(
        spark, text.upper_letters("v"), {" s.p. ": "SP", "N/A": None, "12": ""}
    )


def test_lenient_integer_parsing(spark):
    invalid_cases = dict.fromkeys(["ERRO", "-", "", "5-", "--5", "2147483648", None])
    assert_expression_results(
        spark,
        numbers.parse_integer("v"),
        {" 12 un": 12, "-5": -5, "500.00": 50000, "1e3": 13, **invalid_cases},
    )
    assert_expression_results(
        spark,
        numbers.parse_id("v"),
        {"#9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    )


def test_strict_integer_parsing(spark):
    cases = {
        " +6 ": 6,
        "-12": -12,
        "2.0": None,
        "\t3": None,
        "duas": None,
        "99999999999": None,
    }
    assert_expression_results(spark, numbers.parse_whole_number("v"), cases)


def test_parse_decimal(spark):
    valid_cases = {
        "R$ 956,54": "956.54",
        "412": "412.00",
        "412.705": "412.71",
        "-0.005": "-0.01",
        ",5": "0.50",
        "5.": "5",
    }
    invalid_cases = dict.fromkeys(
        ["3.412,70", "N/A", ".", "-", "1-2", "9" * 17, "9" * 60, None]
    )
    assert_expression_results(
        spark,
        numbers.parse_decimal("v"),
        {
            **{raw: Decimal(amount) for raw, amount in valid_cases.items()},
            **invalid_cases,
        },
    )
    assert_expression_results(
        spark,
        numbers.parse_decimal("v", precision=5),
        {"999.99": Decimal("999.99"), "999.995": None},
    )


def test_ratios(spark):
    df = create_local_df(
        spark, [(201, 200), (-201, 200), (1, 0), (1, -2)], "part int, whole int"
    )
    ratios_df = df.select(
        numbers.ratio("part", "whole"),
        numbers.ratio_or_zero("part", "whole"),
        numbers.rounded_ratio("part", "whole", 2),
    )
    assert ratios_df.collect() == [
        (1.005, 1.005, 1.01),
        (-1.005, -1.005, -1.01),
        (None, 0.0, None),
        (-0.5, 0.0, -0.5),
    ]


def test_parse_date_requires_valid_date_and_exact_format(spark):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "29/02/2024", "29-02-2024"], date(2024, 2, 29)
    )
    invalid_cases = dict.fromkeys(["2023-02-29", "0000-01-01"])
    malformed_inputs = [
        "2024/02/29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-2-9",
        "5/3/24",
        "NaT",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        temporal.parse_date("v"),
        {**valid_cases, **invalid_cases, **dict.fromkeys(malformed_inputs)},
    )
    assert_expression_results(
        spark,
        temporal.parse_date("v", temporal.ALL_DATE_FORMATS),
        {"2024/02/29": date(2024, 2, 29)},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parse_timestamp_is_independent_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30, 5)
    format_variants = [
        " 2018-11-04 00:30:05 ",
        "04/11/2018 00:30:05",
        "2018-11-04T00:30:05",
    ]
    cases = {
        **dict.fromkeys(format_variants, dst_gap_timestamp),
        "2018-11-04 00:30:05.678": dst_gap_timestamp.replace(microsecond=678_000),
        **dict.fromkeys(
            [
                "2018-11-04",
                "2018-11-04 24:00:00",
                "2018-11-04 23:59:60",
                "2018-11-04 00:30:05Z",
            ]
        ),
    }
    assert_expression_results(spark, temporal.parse_timestamp("v"), cases)
    assert_expression_results(
        spark,
        temporal.year_month(temporal.parse_timestamp("v")),
        {"2024-02-01 00:00:00": "2024-02"},
    )


def test_parse_time_of_day(spark):
    valid_cases = {
        " 16:00 ": "16:00:00",
        "06:05:09": "06:05:09",
        "1970-01-01 23:30": "23:30:00",
    }
    assert_expression_results(
        spark,
        temporal.parse_time_of_day("v"),
        {**valid_cases, **dict.fromkeys(["24:00", "6:00", "1970-02-30 10:00"])},
    )


def test_parsers_accept_already_typed_columns(spark):
    typed_df = create_local_df(
        spark,
        [(7, Decimal("1.50"), date(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5), True)],
        "n int, amount decimal(5,2), day date, time timestamp_ntz, flag boolean",
    )
    parsed_df = typed_df.select(
        numbers.parse_integer("n"),
        numbers.parse_decimal("amount"),
        temporal.parse_date("day"),
        temporal.parse_timestamp("time"),
        text.parse_flag("flag"),
    )
    assert tuple(parsed_df.first()) == tuple(typed_df.first())


def test_tax_id_formatting_and_digit_count(spark):
    cases = {
        "012.345.678-90": "012.345.678-90",
        "12345678000190": "12.345.678/0001-90",
        "123": None,
        None: None,
    }
    assert_expression_results(spark, identity.format_tax_id("v"), cases)
    assert_expression_results(
        spark,
        identity.has_digit_count("v", 11),
        {"012.345.678-90": True, "١٢٣": False, None: False},
    )


def test_email_and_phone_normalization(spark):
    assert_expression_results(
        spark,
        identity.usable_email("v"),
        {" Ana@X.Test ": "ana@x.test", "zé@x.test": None, "a@x.test\n": None},
    )
    assert_expression_results(
        spark,
        identity.usable_phone("v"),
        {"(00) 90000-1111": "00900001111", "900001111": None},
    )


def test_masking_handles_short_values(spark):
    assert_expression_results(
        spark,
        identity.mask_middle("v"),
        {"01234567890": "012***90", "12345": "***", "": "***", None: None},
    )
    assert_expression_results(
        spark,
        identity.mask_email("v"),
        {"ana@x.test": "an***@x.test", "@a@b": "***@a", "ana": None},
    )
    cases = {
        "abcd@x.test": "ab****@x.test",
        "ab@x.test": "ab@x.test",
        "🍕🍕🍕": "🍕🍕****",
        "🍕🍕@x": "🍕🍕@x",
    }
    assert_expression_results(spark, identity.mask_mailbox("v"), cases)


def test_surrogate_and_date_keys(spark):
    assert_expression_results(
        spark,
        keys.surrogate_key("cargo", "v"),
        {7: hashlib.sha256(b"cargo||7").hexdigest(), None: None},
        "bigint",
    )
    assert_expression_results(
        spark, keys.date_key("v"), {date(2024, 1, 2): 20240102, None: None}, "date"
    )


def test_row_hash_flattens_structs_and_treats_null_as_empty(spark):
    df = spark.createDataFrame(
        [(1, " á", None)],
        "`a.b` bigint, name string, person struct<x: string, y: string>",
    )
    assert (
        df.select(keys.row_hash(df.schema)).first()[0]
        == hashlib.sha256("1|| á||||".encode()).hexdigest()
    )
