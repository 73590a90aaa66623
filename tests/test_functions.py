import random
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.dates import (
    date_key,
    elapsed_days,
    month_key,
    month_index,
    month_start,
    parse_date,
)
from orderlake.functions.numbers import parse_count, parse_price, ratio, safe_ratio
from orderlake.functions.text import (
    WHITESPACE,
    comparison_key,
    get_comparison_key,
    digest,
    header_name,
    replace_values,
    standardize,
)
from tests.support import collect_dicts, create_df


def evaluate(spark, function, inputs, schema="value string"):
    df = create_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
        schema,
    )
    return [
        row["result"]
        for row in collect_dicts(
            df.select(function(*map(F.col, df.columns)).alias("result"))
        )
    ]


@pytest.fixture(scope="module")
def random_texts():
    """Generate random strings from alphabets that cover every branch, plus strings covering Unicode 3.2 characters."""
    rng = random.Random(3)
    alphabets = [
        "aB -'",
        "abAB1. -'\\^[]&éÉ",
        "aAsSkKiIßſıİŉǆǅﬁªÿµK̇ -\t\xa0\n",
        "aZжЖ外आ👍\0　 ",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(7)))
        for alphabet in alphabets
        for _ in range(5000)
    ]
    unicode_3_2 = unicodedata.ucd_3_2_0
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicode_3_2.category(chr(code)) not in ("Cn", "Cs", "Co", "Lo")
    ]
    # Skip two letters that gained uppercase forms in Unicode 16: results depend on the versions Python and Spark ship.
    return texts + [
        f"{character}b{character}c" for character in characters if character not in "ƛɤ"
    ]


def test_standardize_matches_python_title_case(spark, random_texts):
    expected = [text.strip(WHITESPACE).title() for text in random_texts]
    assert evaluate(spark, standardize, [*random_texts, "ΟΔΟΣ ΑΣ", None]) == [
        *expected,
        "Οδος Ας",
        None,
    ]


def test_standardize_uses_final_sigma_only_at_word_end(spark):
    texts = [
        f"{prefix}Σ{separator}{suffix}"
        for prefix in ("", "Α")
        for separator in ("", *"'’.:- 1", "'.")
        for suffix in ("", "Α", "Σ")
    ]
    assert evaluate(spark, standardize, texts) == [
        text.strip().title() for text in texts
    ]


def test_standardize_handles_long_strings(spark):
    texts = [
        "Ab " * 40_000 + "x",
        "a1 " * 40_000,
        "é1ж " * 20_000,
        "a" + " " * 100_000 + "b\t",
    ]
    assert evaluate(spark, standardize, texts) == [
        text.strip().title() for text in texts
    ]


def test_comparison_keys_match_iff_standardized_strings_match(spark, random_texts):
    standardized = [text.strip(WHITESPACE).title() for text in random_texts]
    keys = evaluate(spark, comparison_key, random_texts)
    assert len(set(keys)) == len(set(standardized)) == len(set(zip(keys, standardized)))
    assert keys == [get_comparison_key(text) for text in standardized]
    assert get_comparison_key("AB") not in keys


def test_replace_values_uses_exact_matches_without_chaining(spark):
    replacements = {"Lorry": "Truck", "Truck": "Road"}
    result = evaluate(
        spark,
        lambda text: replace_values(text, replacements),
        ["Lorry", "Truck", "Trucks", None],
    )
    assert result == ["Truck", "Road", "Trucks", None]


def test_header_name_normalizes_case_and_whitespace(spark):
    assert evaluate(spark, header_name, ["\xa0Unit Cost\t", "A  B.c", " "]) == [
        "unit_cost",
        "a__b.c",
        "",
    ]


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    texts = [
        None,
        "",
        "a",
        "\0",
        "\0\1",
        "\0\2",
        "\0\3",
        "a\0\3",
        "|",
        "|1",
        "|0",
        "|,",
        "a|,",
        ",",
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert len(set(evaluate(spark, digest, pairs, "a string, b string"))) == len(pairs)


def test_parse_date_accepts_only_valid_in_range_dates_in_known_formats(spark):
    valid_dates = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "02/03/2024": datetime(2024, 2, 3),
        "2/3/2024": datetime(2024, 2, 3),
    }
    invalid_dates = [
        "2023-02-29",
        "2024-2-3",
        "13/1/2024",
        "1/1/24",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "45210",
    ]
    invalid_dates += [
        "2024-01-01T10:00:00",
        "2024-01-01\n",
        " 2024-01-01",
        "२०२४-01-01",
        "9999-12-31",
        "today",
        "",
        None,
    ]
    assert evaluate(spark, parse_date, [*valid_dates, *invalid_dates]) == [
        *valid_dates.values(),
        *[None] * len(invalid_dates),
    ]


def test_parse_date_enforces_year_range(spark):
    parsed = evaluate(
        spark, parse_date, [f"{year:04d}-06-01" for year in range(10_000)]
    )
    assert [timestamp.year for timestamp in parsed if timestamp] == list(
        range(1678, 2262)
    )


def test_parse_date_supports_custom_formats(spark):
    result = evaluate(
        spark,
        lambda text: parse_date(text, ["d.M.yyyy HH:mm"]),
        ["3.2.2024 10:15", "3x2x2024 10:15"],
    )
    assert result == [datetime(2024, 2, 3, 10, 15), None]


def test_elapsed_days_are_floored_and_ignore_daylight_saving(spark):
    due_at = datetime(2024, 3, 9, 23)
    arrivals = [
        datetime(2024, 3, 9, 1),
        datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 23),
        None,
    ]
    result = evaluate(
        spark,
        elapsed_days,
        [(arrival, due_at) for arrival in arrivals],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert result == [-1, 0, 1, None]


def test_date_and_month_keys(spark):
    timestamps = [datetime(2024, 3, 5, 23), datetime(1678, 12, 31), None]
    schema = "moment timestamp_ntz"
    assert evaluate(spark, date_key, timestamps, schema) == [20240305, 16781231, None]
    round_trip = evaluate(
        spark,
        lambda timestamp: month_key(month_start(month_index(timestamp))),
        timestamps,
        schema,
    )
    assert (
        evaluate(spark, month_key, timestamps, schema)
        == round_trip
        == ["2024-03", "1678-12", None]
    )


def test_ratios_handle_nulls_and_division_by_zero(spark):
    pairs = [(3, 2), (1, 0), (None, 2), (1, None), (0, -4)]
    schema = "a long, b long"
    assert evaluate(spark, ratio, pairs, schema) == [1.5, None, None, None, 0.0]
    assert list(map(str, evaluate(spark, safe_ratio, pairs, schema))) == [
        "1.5",
        "0.0",
        "0.0",
        "0.0",
        "0.0",
    ]


def test_parse_count_handles_text_and_numeric_cells(spark):
    text_cases = {
        "12": 12,
        "+007.00": 7,
        "-3.": -3,
        str(2**63 - 1): 2**63 - 1,
        "0" * 50 + "1": 1,
    }
    text_cases |= dict.fromkeys(
        [
            "1.5",
            "1." + "0" * 30 + "1",
            "1e3",
            " 12",
            "1,200",
            "12 pcs",
            str(2**63),
            "-",
            ".",
        ]
    )
    numeric_cases = {
        "1E3": 1000,
        "1.5E+1": 15,
        "15E-1": None,
        "1E30": None,
        "1E-30": None,
        "0E-30": 0,
    }
    cells = [(text, False) for text in text_cases] + [
        (text, True) for text in numeric_cases
    ]
    assert evaluate(spark, parse_count, cells, "a string, b boolean") == [
        *text_cases.values(),
        *numeric_cases.values(),
    ]


def test_parse_price_handles_text_and_numeric_cells(spark):
    cells = [("2.00005", False), ("-2.00005", False), (".5", False), ("1.2E-3", True)]
    cells += [("1e3", False), ("1" * 15, False)]
    expected = [
        Decimal("2.0001"),
        Decimal("-2.0001"),
        Decimal("0.5"),
        Decimal("0.0012"),
        None,
        None,
    ]
    assert evaluate(spark, parse_price, cells, "a string, b boolean") == expected
