import random
from datetime import date, datetime
from fractions import Fraction
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollcrew.functions import text, times
from pollcrew.functions.numbers import rounded_percent
from pollcrew.functions.similarity import best_window_score, partial_ratio
from pollcrew.model import clock_label
from tests import brute_force
from tests.odd_tables import NBSP, IDEOGRAPHIC_SPACE
from tests.support import frame


def assert_maps(spark, func, expected: dict):
    df = frame(spark, value=list(expected))
    assert dict(df.select("value", func(F.col("value"))).collect()) == expected


def test_normalize_location(spark):
    expected = {
        "Hello, World!": "hello world!",
        "Test*Location": "testlocation",
        "  Multiple   Spaces  ": "multiple spaces",
        f"{IDEOGRAPHIC_SPACE}CAFÉ{NBSP}\t\nHall\r\n": "café hall",
        "* Old Mill ,": " old mill ",
        "**": "",
        None: None,
    }
    assert_maps(spark, text.normalize_location, expected)


def test_trim_and_collapse_use_same_whitespace_characters(spark):
    padded_df = frame(
        spark, value=[f"{chr(code_point)}x" for code_point in range(1, 0x3100)]
    )
    assert padded_df.filter(
        text.trim_whitespace("value") != F.trim(text.collapse_whitespace("value"))
    ).isEmpty()


def test_address_tail_needs_more_than_five_words(spark):
    assert_maps(
        spark,
        text.address_tail,
        {" a b c d e ": None, " a b c d e f ": "b c d e f", "": None},
    )


def test_extract_district(spark):
    expected = {
        "Upper Elm 2024 Fall": "UPPER ELM",
        f" upper{NBSP}\nelm 2024": "UPPER ELM",
        "Upper Elm 116": "UPPER",
        "Upper Elm 20245 Fall 2024": "UPPER ELM 20245 FALL",
        "2024 Elm 2025": "2024",
        "word " * 20_000 + "2024": ("WORD " * 20_000).strip(),
        " ": "",
        None: "",
    }
    assert_maps(spark, text.extract_district, expected)


def test_extract_digits(spark):
    assert_maps(
        spark,
        text.extract_digits,
        {"(055) 501-00 x7": "055501007", "٣ none": "", None: ""},
    )


def test_maps_url_encodes_like_a_url_path(spark):
    addresses = [
        "".join(map(chr, range(1, 128))),
        "55 Café Ave #5/B ~ Lot C+D*",
        "100% %2F %7E 🏫",
    ]
    expected = {address: text.MAPS_URL_PREFIX + quote(address) for address in addresses}
    assert_maps(spark, text.maps_url, expected | {"": "", None: ""})


def test_parse_timestamp(spark):
    valid_inputs = [
        "03/25/2024 18:00",
        "3/25/2024 6:00 PM",
        "3/25/2024 06:00 pM",
        f"{NBSP}2024-03-25 18:00:00\n",
    ]
    invalid_inputs = [
        *(
            "02/30/2024 10:00",
            "25/03/2024 10:00",
            "3/25/2024 24:00",
            "3/25/2024 13:00 PM",
            "3/25/2024 0:30 AM",
        ),
        *(
            "3/25/24 18:00",
            "3/25/2024 6:00PM",
            "3/25/2024",
            "2024-03-25 18:00",
            "2024-03-25T18:00:00",
        ),
        *(
            "2024-03-25 23:59:60",
            "0000-01-01 00:00:00",
            "03/25/2024 18:00 sharp",
            "TBD",
            "",
            None,
        ),
    ]
    expected = dict.fromkeys(valid_inputs, datetime(2024, 3, 25, 18)) | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(
        spark,
        times.parse_timestamp,
        expected | {"2/29/2024 12:05 am": datetime(2024, 2, 29, 0, 5)},
    )


def test_date_and_time_of_day_use_utc(spark):
    def split_timestamp(value):
        timestamp = times.parse_timestamp(value)
        return F.struct(times.utc_date(timestamp), times.second_of_day(timestamp))

    expected = {
        "2024-03-10 02:30:00": (date(2024, 3, 10), 9000),
        "1969-12-31 23:59:59": (date(1969, 12, 31), 86399),
    }
    assert_maps(spark, split_timestamp, expected)


def test_item_time_range(spark):
    rng = random.Random(1)
    tokens = [
        "6am",
        "12 PM",
        "12am",
        "09:30pm",
        "1",
        "0",
        ":15",
        ":75",
        " ",
        "am",
        "pm",
        "-",
        " to ",
        "Shift ",
    ]
    items = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)}
    expected = {item: brute_force.parse_item_time_range(item) for item in items} | {
        "11am-1pm": (660, 780),
        "12pm to 3:00 pm": (720, 900),
        "6pm-12am": (1080, 0),
        **dict.fromkeys(
            ["6-8am", "13:00pm-2pm", "Shift 1: 6am-9am", None], (None, None)
        ),
    }
    assert_maps(spark, lambda item: F.struct(*times.item_time_range(item)), expected)


def test_slot_labels(spark):
    labels = {
        m: datetime(2024, 1, 1, m // 60, m % 60).strftime("%I:%M %p").lstrip("0")
        for m in range(24 * 60)
    }
    assert_maps(spark, times.slot_label, labels)
    assert {minute: clock_label(minute) for minute in labels} == labels
    assert_maps(
        spark,
        times.slot_number,
        {"5:30 AM": 0, "7:00 PM": 27, "6:15 AM": None, "": None, None: None},
    )


def test_rounded_percent_rounds_exact_fraction_half_to_even(spark):
    pairs = [
        (part, whole)
        for whole in (*range(1, 110), 2000, 6000)
        for part in range(whole + 1)
    ]
    fractions_df = frame(spark, part=[p for p, _ in pairs], whole=[w for _, w in pairs])
    for part, whole, actual in fractions_df.select(
        "*", rounded_percent(F.col("part"), F.col("whole"))
    ).collect():
        assert actual == round(Fraction(1000 * part, whole)) / 10


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.text("abc é", min_size=1, max_size=14), st.text("abc é", min_size=1, max_size=14)
)
def test_best_window_score_matches_brute_force(first, second):
    assert best_window_score(first, second) == brute_force.window_score(first, second)


def test_partial_ratio_of_columns(spark):
    expected = {"at 1 main st": 100.0, "main st x": 87.5, "": None, None: None}
    assert_maps(spark, lambda value: partial_ratio(value, F.lit("1 main st")), expected)
