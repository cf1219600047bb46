import calendar
import re
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colophon.functions.dates import (
    ADDITIONAL_FORMATS,
    date_shape,
    decade_of,
    first_matching_format,
    parse_year,
    year_from_formats,
)
from colophon.functions.timetable import Timetable, utc_literal
from tests.support import evaluate_column_function, settings

EXPECTED_YEARS = {
    "March 05, 1995": 1995,
    "March 5, 1995": 1995,
    "1995": 1995,
    "March 1995": 1995,
    "mar 1995": 1995,
    "MAY  5,  1995": 1995,
    " 1995": 1995,
    "1995-13-45": 1995,
    "1995?": 1995,
    "1995\n": 1995,
    "0000": 0,
    "February 29, 1996": 1996,
    "February 29, 2000": 2000,
    "February 29, 1900": None,
    "February 29, 1995": None,
    "April 31, 1995": None,
    "March 0, 1995": None,
    "March 005, 1995": None,
    "12 March 1995": None,
    "March 5 1995": None,
    "March, 1995": None,
    "Mar. 1995": None,
    "Sept 1995": None,
    "c1995": None,
    "199?": None,
    "19950304": None,
    "\t1995": None,
    "x\n1995": None,
    "１９９５": None,
    "": None,
    None: None,
}

MONTHS = {
    name.lower(): number
    for names in (calendar.month_name, calendar.month_abbr)
    for number, name in enumerate(names)
    if name
}


def year_by_hand(text):
    match = re.match(
        r" *(?:([A-Za-z]+) +(?:(\d\d?), +)?)?(\d{4})(?!\d)", text, re.ASCII
    )
    if not match or (match[1] and match[1].lower() not in MONTHS):
        return None
    try:
        if match[2]:
            # Python dates have no year 0, so use an equivalent year in the 400-year cycle.
            date(int(match[3]) % 400 + 400, MONTHS[match[1].lower()], int(match[2]))
    except ValueError:
        return None
    return int(match[3])


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parses_known_dates_under_every_parser_policy(spark, policy):
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert evaluate_column_function(spark, parse_year, EXPECTED_YEARS) == list(
            EXPECTED_YEARS.values()
        )


def test_parse_year_matches_reference_for_every_calendar_day(spark):
    days = [f"{month} {day}, 1995" for month, day in product(MONTHS, range(33))]
    leap_days = [f"Feb 29, {year:04d}" for year in range(10_000)]
    texts = days + leap_days
    assert evaluate_column_function(spark, parse_year, texts) == list(
        map(year_by_hand, texts)
    )


DATE_FRAGMENTS = [
    " ",
    "  ",
    ",",
    ", ",
    "March ",
    "feb ",
    "Jun",
    "e",
    "0",
    "1",
    "29",
    "31",
    "1996",
    "?",
]


@examples(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(DATE_FRAGMENTS), max_size=7).map("".join), min_size=200
    )
)
def test_parse_year_matches_reference_for_generated_strings(spark, texts):
    assert evaluate_column_function(spark, parse_year, texts) == list(
        map(year_by_hand, texts)
    )


def test_uses_first_matching_format(spark):
    cases = {
        "1995-03-04": (1, 1995),
        "03/04/1995": (2, 1995),
        "25/04/1995": (3, 1995),
        "4 MARCH 1995": (4, 1995),
        "march 04 1995": (5, 1995),
        "19960229": (6, 1996),
        "C1995": (7, 1995),
        "[0000]": (8, 0),
        "1582-10-10": (1, 1582),
        "19950229": None,
        "31/04/1995": None,
        "4 Mar 1995": None,
        "004 March 1995": None,
        "4  March 1995": None,
        "3/4/1995": None,
        "c-1995": None,
        "c+19950": None,
        "c1995 ": None,
        "c1995\n": None,
    }
    actual = evaluate_column_function(
        spark, lambda text: first_matching_format(text, ADDITIONAL_FORMATS), cases
    )
    assert actual == list(cases.values())


def test_uses_declared_formats_by_default(spark):
    texts = ["March 05, 1995", "1996", "March 1997", "March 5, 1998", "1995?"]
    assert evaluate_column_function(spark, year_from_formats, texts) == [
        1995,
        1996,
        1997,
        1998,
        None,
    ]


def test_accepts_any_spark_datetime_pattern(spark):
    formats = ["yyyy-MM-dd[ HH:mm]", "MMM ''yy"]
    texts = ["1995-03-04", "1996-03-04 10:30", "Mar '07", "1995-03-04 25:00"]
    years = evaluate_column_function(
        spark, lambda text: year_from_formats(text, formats), texts
    )
    assert years == [1995, 1996, 2007, None]


def test_rejects_empty_format_list(spark):
    with pytest.raises(ValueError, match="at least one"):
        year_from_formats(F.lit("1995"), [])


def test_date_shapes_and_decades(spark):
    assert evaluate_column_function(
        spark, date_shape, ["12 March 1995", "n.d.", "é9"]
    ) == ["99 a 9999", "a.a.", "é9"]
    assert evaluate_column_function(
        spark, decade_of, [1999, 2000, -1, None], "int"
    ) == [1990, 2000, -10, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_schedule_uses_utc_across_dst_transition(spark, zone):
    schedule = Timetable(datetime(2022, 3, 12, 2, 30), timedelta(hours=24))
    cases = {
        "2020-01-01 00:00:00": "2022-03-12 02:30:00",
        "2022-03-12 02:30:00": "2022-03-12 02:30:00",
        "2022-03-12 02:30:00.000001": "2022-03-13 02:30:00",
        "2022-03-13 03:00:00": "2022-03-14 02:30:00",
    }

    def get_next_run(text):
        return schedule.next_run(text.cast("timestamp_ntz")).cast("string")

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_column_function(spark, get_next_run, cases) == list(
            cases.values()
        )


def test_converts_timezone_aware_datetime_to_utc(spark):
    noon = datetime(2022, 4, 1, 12, tzinfo=UTC).astimezone(timezone(timedelta(hours=5)))
    assert spark.range(1).select(utc_literal(noon)).first()[0] == datetime(
        2022, 4, 1, 12
    )
