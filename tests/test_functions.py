"""Test column expressions. All malformed values here are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import evaluate
from venuecast.functions import constants, features, numbers, text, times

NAN, INF = float("nan"), float("inf")


def check(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type), strict=True))
        == expected
    )


def test_non_finite_doubles_become_null(spark):
    assert evaluate(spark, numbers.finite, [1.5, NAN, INF, -INF, None], "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_number_enforces_strict_format(spark):
    valid = {".75": 0.75, "1.5e2": 150.0, " -3. ": -3.0, "+8": 8.0, "1E-2": 0.01}
    invalid = [
        "12,50",
        "nan",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        "",
        ".",
        "e5",
        "1e",
        "1e999",
        "\t1",
        "1\n",
        "١٢",
        None,
    ]
    check(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parses_ids_without_precision_loss(spark):
    valid = {
        **dict.fromkeys(
            [
                "41",
                "41.0",
                "0041",
                " 41.",
                "+41",
                "4.1e1",
                "410e-1",
                ".41e2",
                "41." + "0" * 50,
            ],
            41,
        ),
        **dict.fromkeys(["0", "-0.0", ".0", "0e999999999999"], 0),
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "77.5",
        "9223372036854775808",
        "1e19",
        "1e-999999999",
        "41." + "0" * 30 + "1",
        "0." + "9" * 25,
        "12x",
        "",
        None,
    ]
    check(spark, numbers.parse_whole, valid | dict.fromkeys(invalid))


def test_parse_truncated_rounds_toward_zero(spark):
    valid = {
        "41.9": 41,
        "-41.9": -41,
        "4.19e1": 41,
        "-.5": 0,
        "1e-400": 0,
        "9223372036854775807.9": 2**63 - 1,
    }
    check(
        spark,
        numbers.parse_truncated,
        valid | dict.fromkeys(["9223372036854775808", "1e19", "1e999", "x"]),
    )


def test_parse_day_requires_valid_date_and_format(spark):
    valid = {"2025-01-05": date(2025, 1, 5), " 20240229 ": date(2024, 2, 29)}
    invalid = [
        "2025-02-29",
        "20251301",
        "2025-0105",
        "2025-1-5",
        "2025-01-05 10:00",
        "00000101",
        "2025",
        "",
        None,
    ]
    check(spark, times.parse_day, valid | dict.fromkeys(invalid))


def test_wall_clock_time_is_preserved_in_dst_gap(spark):
    valid = {
        "2:30": datetime(2025, 3, 9, 2, 30),
        " 23:59:59 ": datetime(2025, 3, 9, 23, 59, 59),
    }
    invalid = [
        "24:00",
        "12:60",
        "12:00:60",
        "12",
        "1:2",
        "012:00",
        "12:00:00.5",
        "",
        None,
    ]
    check(
        spark,
        lambda time_col: times.combine_date_and_time(lit(date(2025, 3, 9)), time_col),
        valid | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.minute_start, datetime(2024, 3, 10, 2, 30)),
        (times.week_start, date(2024, 3, 4)),
        (times.month_label, "2024-03"),
        (times.wall_micros, 1_710_037_815_000_007),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, function, expected):
    check(
        spark,
        function,
        {datetime(2024, 3, 10, 2, 30, 15, 7): expected, None: None},
        "timestamp_ntz",
    )


def test_text_normalization_keeps_only_ascii_letters(spark):
    check(
        spark,
        text.plain_letters,
        {"  CAFÉ  Niño #12 ": "caf ni o", "123": "", None: None},
    )
    check(
        spark,
        text.plain_title,
        {" D'OLMER-vask #12": "D Olmer Vask", "D Olmer Vask": "D Olmer Vask", "麺": ""},
    )


def test_title_case_matches_python(spark):
    values = [
        "d'olmer-VASK 2b",
        "\t ÑANDÚ  élite ",
        "ßIG ﬁn",
        "ΟΔΟΣ ΜΑΣ",
        "麺a🍦B",
        " Fine As Is",
        "A b",
        "AB",
        "X ",
        "",
        " ",
    ]
    check(
        spark,
        text.title_case,
        {value: value.strip().title() for value in values} | {None: None},
    )


def test_match_key_preserves_accents_and_collapses_whitespace(spark):
    check(spark, text.match_key, {"\tCAFÉ   Niño #1\n": "café niño #1", " ": ""})


def test_case_conversion_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        check(spark, text.match_key, {"ÍNDIO": "índio"})
        check(spark, text.plain_title, {"Ñ ISLA isla": "Isla Isla"})
        check(spark, text.title_case, {"ÍNDIO iris": "Índio Iris"})
    finally:
        locale_class.setDefault(original_locale)


@pytest.mark.parametrize(
    "texts", [[], ["", "it's", "a\\'); --", "${spark.master}", "麺🍦\n\0"]]
)
def test_array_literals_round_trip(spark, texts):
    longs = [len(value) - 2**63 for value in texts]
    arrays_df = spark.range(1).select(
        constants.string_array(texts), constants.long_array(longs)
    )
    assert tuple(arrays_df.first()) == (texts, longs)


def test_long_text_is_normalized_without_truncation(spark):
    normalized = " ".join(["Word"] * 50_000)
    for function in (text.plain_title, text.title_case):
        assert evaluate(spark, function, [normalized, f"{normalized} last "]) == [
            normalized,
            f"{normalized} Last",
        ]


def test_time_band_and_time_slot_use_different_boundaries(spark):
    hours = [0, 6, 7, 12, 18, 19, 22, None]
    assert evaluate(spark, features.time_band, hours, "int") == [
        *("Madrugada", "Madrugada", "Manana", "Manana", "Tarde", "Noche", "Noche", None)
    ]
    assert evaluate(spark, features.time_slot, hours, "int") == [
        *(
            "Madrugada",
            "Manana",
            "Manana",
            "Tarde",
            "Noche",
            "Noche",
            "Madrugada",
            "Madrugada",
        )
    ]


def test_age_buckets_include_upper_bound(spark):
    expected = {
        0.0: None,
        25.0: "Joven",
        25.5: "Adulto_Joven",
        100.0: "Senior",
        101.0: None,
        NAN: None,
        None: None,
    }
    check(
        spark,
        lambda age: features.bucketize(
            age, features.AGE_EDGES, features.AGE_GROUP_LABELS
        ),
        expected,
        "double",
    )
