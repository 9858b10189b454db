"""Test column expressions on edge cases. All people, cards and malformed strings are synthetic."""

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_dataframe, values
from tillwatch.functions.csv_text import split_fields, split_records, try_cast_field
from tillwatch.functions.geo import haversine_km
from tillwatch.functions.numbers import percent, total_amount
from tillwatch.functions.personal import MASK, age_group, hash_card_number, mask_text
from tillwatch.functions.rows import fingerprint
from tillwatch.functions.text import normalize_name
from tillwatch.functions.times import (
    day_of_week,
    day_or_night,
    parse_event_time_ntz,
    event_time,
    is_weekend,
)
from tillwatch.schemas import DOUBLE, INT, STRING, make_schema


def assert_maps(spark, expression, cases):
    """Assert that `expression` over a `text` column maps each key in `cases` to its value."""
    df = make_dataframe(
        spark, make_schema(text=STRING), [{"text": text} for text in cases]
    )
    assert dict(values(df, "text", expression.alias("result"))) == cases


def test_mask_text_masks_each_line_and_preserves_line_breaks(spark):
    cases = {
        "Ann": MASK,
        " ": MASK,
        "": "",
        None: None,
        "\n": "\n",
        "Flat 2\nRoad": f"{MASK}\n{MASK}",
        "Flat 2\r\n\r\nRoad\n": f"{MASK}\r\n\r\n{MASK}\n",
        "Flat 2\u2028Road": f"{MASK}\u2028{MASK}",
    }
    assert_maps(spark, mask_text("text"), cases)


def test_card_hash_is_sha256_of_salt_and_number(spark):
    digest = "0b6125dafe1864974a5a87b51a34124f82913eef3029bbbd7ead4199a1589922"
    assert_maps(
        spark, hash_card_number("text"), {"4000000000000001": digest, None: None}
    )
    assert_maps(
        spark,
        hash_card_number("text", salt="4000"),
        {"000000000001": digest, None: None},
    )


def test_age_group_uses_365_25_days_per_year(spark):
    cases = {
        "2030-01-01": "18-25",
        "2015-01-01": "18-25",
        "1998-02-01": "18-25",
        "1998-01-31": "26-35",
        "1988-02-01": "36-50",
        "1973-01-01": "51-65",
        "1958-06-01": "51-65",
        "1958-01-01": "65+",
        "1990-02-30": "65+",
        "1990-1-1": "65+",
        None: "65+",
    }
    assert_maps(spark, age_group("text", date(2024, 2, 1)), cases)


def test_age_group_defaults_to_current_date(spark):
    assert_maps(spark, age_group("text"), {f"{date.today().year - 30}-01-01": "26-35"})


def test_parse_event_time_uses_utc_and_strict_format(spark):
    in_daylight_saving_gap = datetime(2024, 3, 10, 2, 30)
    valid = dict.fromkeys(
        ["2024-03-10 02:30:00", "2024-03-10T02:30:00"], in_daylight_saving_gap
    )
    invalid = [
        "2024-03-10",
        "2024-03-10 02:30:00.5",
        "2023-02-29 00:00:00",
        "2024-03-10 2:30:00",
    ]
    assert_maps(spark, event_time("text"), valid | dict.fromkeys(invalid))


def test_daytime_is_from_6am_to_10pm(spark):
    periods = {
        "05:59:59": "Night",
        "06:00:00": "Day",
        "21:59:59": "Day",
        "22:00:00": "Night",
    }
    cases = {f"2024-01-05 {time}": period for time, period in periods.items()}
    assert_maps(
        spark, day_or_night(parse_event_time_ntz("text")), cases | {None: "Night"}
    )


def test_week_starts_on_sunday_and_weekend_on_saturday(spark):
    friday, saturday, sunday = (f"2024-01-0{day} 00:00:00" for day in (5, 6, 7))
    event_time = parse_event_time_ntz("text")
    assert_maps(
        spark, day_of_week(event_time), {friday: 5, saturday: 6, sunday: 0, None: None}
    )
    assert_maps(
        spark,
        is_weekend(event_time),
        {friday: False, saturday: True, sunday: True, "": False},
    )


def test_percentages_round_half_up_exactly(spark):
    cases = {
        (23, 160): 14.38,
        (201, 20_000): 1.01,
        (10**15, 3 * 10**15): 33.33,
        (0, 0): None,
    }
    results = F.array(
        *(percent(F.lit(part), F.lit(total).cast("long")) for part, total in cases)
    )
    assert values(spark.range(1), results) == [list(cases.values())]


def test_sum_amounts_uses_decimal_arithmetic(spark):
    amounts_df = make_dataframe(
        spark, make_schema(amt=DOUBLE), [{"amt": amt} for amt in (0.1, 0.2, None)]
    )
    assert values(amounts_df.agg(total_amount())) == [0.3]
    assert values(amounts_df.limit(0).agg(total_amount())) == [0.0]


def test_haversine_distance_edge_cases(spark):
    half_circumference_km = math.pi * 6371
    cases = {
        (40, -75, 40, -75): 0,
        (90, 0, -90, 0): half_circumference_km,
        (0, 179.5, 0, -179.5): half_circumference_km / 180,
        (91, 0, 0, 0): None,
    }
    results = F.array(
        *(haversine_km(*map(F.lit, coordinates)) for coordinates in cases)
    )
    assert values(spark.range(1), results) == [pytest.approx(list(cases.values()))]


def test_normalize_name_lowercases_trims_spaces_and_normalizes_unicode(spark):
    cases = {" CAFE\u0301 ": "café", "Café": "café", "a  b\t": "a  b\t"}
    assert_maps(spark, normalize_name("text"), cases)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = make_dataframe(
        spark, make_schema(x=STRING, y=STRING), [{"x": x, "y": y} for x, y in pairs * 2]
    )
    assert len(set(values(df, *fingerprint("x", "y").values()))) == len(pairs)


def test_try_cast_field_returns_null_for_invalid_or_non_finite_numbers(spark):
    invalid_doubles = dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "3d", "0x10", "12,50"]
    )
    assert_maps(
        spark,
        try_cast_field(F.col("text"), DOUBLE),
        invalid_doubles | {"-.5": -0.5, "1e2": 100},
    )
    invalid_ints = dict.fromkeys(["", "1.5", "2147483648", "many"])
    assert_maps(spark, try_cast_field(F.col("text"), INT), invalid_ints | {"007": 7})


csv_tables = st.lists(
    st.lists(st.text('a ,"\r\n\\é', max_size=6), min_size=1, max_size=4)
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    tables=st.lists(csv_tables, min_size=25, max_size=25),
    end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_splitting_round_trips_with_python_csv_writer(spark, tables, end):
    cases = {}
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=end).writerows(table)
        cases[buffer.getvalue()] = table
    assert_maps(spark, F.transform(split_records(F.col("text")), split_fields), cases)


def test_csv_splitting_handles_large_fields(spark):
    field = 'line "one",\n' * 50_000
    text = '\ufeffa,"' + field.replace('"', '""') + '"'
    split_expr = F.transform(split_records(F.col("text")), split_fields)
    assert_maps(spark, split_expr, {text: [["a", field]]})
