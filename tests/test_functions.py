import csv
import io
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightcase.functions import csv_dialect
from flightcase.functions.aggregates import arg_max, mean_to_four_decimals
from flightcase.functions.fields import (
    parse_date,
    parse_flag,
    parse_integer,
    is_date,
    is_number,
)
from flightcase.functions.text import match_key, upper_ascii

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("Doña Ana", "DONA ANA", True),
        ("é", "E\N{COMBINING ACUTE ACCENT}", True),
        ("İzmir", "izmir", True),
        ("Việt", "VIET", True),
        ("ΟΔΌΣ", "οδοσ", True),
        ("Straße", "STRASSE", True),
        ("STRA\N{LATIN CAPITAL LETTER SHARP S}E", "strasse", True),
        ("Łódź", "Lodz", True),
        ("Tromsø", "TROMSO", True),
        ("Đǿħ", "doh", True),
        (None, "", True),
        ("K1", "K1 ", False),
        ("a b", "a\N{NO-BREAK SPACE}b", False),
        ("a-b", "ab", False),
        ("", " ", False),
    ],
)
def test_match_key_ignores_only_case_and_accents(spark, first, second, expected):
    first_key, second_key = evaluate(spark, match_key("value"), [first, second])
    assert (first_key == second_key) is expected


def test_match_key_strips_accents_from_all_latin_letters(spark):
    letters = [
        chr(code_point) for code_point in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
    ]
    for key in evaluate(spark, match_key("value"), letters):
        assert not any(map(unicodedata.combining, unicodedata.normalize("NFD", key)))


def test_upper_ascii_changes_only_a_to_z(spark):
    assert evaluate(spark, upper_ascii("value"), ["n1a ", "néß"]) == ["N1A ", "Néß"]


def test_date_parsing_requires_valid_iso_dates(spark):
    valid = {"2020-02-29": date(2020, 2, 29), "1000-01-01": date(1000, 1, 1)}
    invalid = [
        "2021-02-29",
        "2020-2-9",
        "0999-01-01",
        "2020-02-29\n",
        " 2020-02-29",
        "",
        None,
    ]
    parsed = F.when(is_date("value"), parse_date("value"))
    assert evaluate(spark, parsed, list(valid)) == list(valid.values())
    assert evaluate(spark, is_date("value"), invalid) == [False] * len(invalid)


def test_is_number_rejects_unsupported_formats(spark):
    values = [
        "1e3",
        "+1",
        "1.",
        ".5",
        "1,204",
        " 1",
        "1\n",
        "1234567890",
        "NaN",
        "-",
        "٣",
        "",
        None,
    ]
    assert evaluate(spark, is_number("value"), values) == [False] * len(values)


@few_examples
@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,9}(\.[0459]{1,45})?", fullmatch=True), min_size=20
    )
)
def test_parse_integer_rounds_half_away_from_zero(spark, values):
    expected = [
        int(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert (
        evaluate(spark, F.when(is_number("value"), parse_integer("value")), values)
        == expected
    )


def test_parse_flag_uses_rounded_integer(spark):
    flags = evaluate(
        spark, parse_flag("value"), ["1.00", "0.00", "0.4", "-0.5", "", None]
    )
    assert flags == [True, False, False, True, None, None]


@few_examples
@given(
    st.lists(
        st.lists(st.text(',"\\ #aé', max_size=5), min_size=2, max_size=4), min_size=20
    )
)
def test_parse_line_round_trips_python_csv_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    line_col = csv_dialect.strip_carriage_return(F.col("value"))
    parsed = evaluate(
        spark, csv_dialect.parse_line(line_col, ["a", "b", "c"], "ragged"), lines
    )

    assert evaluate(spark, csv_dialect.field_count(line_col), lines) == [
        len(r) for r in records
    ]
    for record, (*fields, corrupt_record) in zip(records, parsed):
        assert (corrupt_record is None) == (len(record) == 3)
        if corrupt_record is None:
            assert [field or "" for field in fields] == record


def test_format_line_uses_minimal_quoting(spark):
    values = [" a ", "a,b", 'say "hi"', "two\nlines", "back\\slash", "", None]
    formatted = evaluate(spark, csv_dialect.format_line([F.col("value")]), values)
    assert formatted == [
        " a ",
        '"a,b"',
        '"say ""hi"""',
        '"two\nlines"',
        "back\\slash",
        "",
        "",
    ]


@pytest.mark.parametrize(("one_value", "expected"), [(1, "0.0313"), (-1, "-0.0313")])
def test_mean_rounds_half_away_from_zero(spark, one_value, expected):
    values = spark.range(32).select(
        F.when(F.col("id") == 0, one_value).otherwise(0).alias("value")
    )
    assert values.agg(mean_to_four_decimals("value")).first()[0] == Decimal(expected)


def test_arg_max_breaks_ties_by_lowest_id(spark):
    scores = spark.createDataFrame([(3, 9), (2, 9), (1, 8)], "id long, score long")
    assert scores.agg(arg_max("id", "score")).first()[0] == 2
