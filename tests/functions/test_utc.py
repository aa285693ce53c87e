from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.calendar import MAX_DAYS, Calendar
from tests.awkward import EDGE_TIMESTAMP_STRINGS
from tests.rows import epoch, make_df, collect_sorted_tuples, values

# The 32-bit limits, the Unix epoch boundary, a leap day and the session zone's DST transitions.
TIMESTAMPS = [
    *(-(2**31), -1, 0, 2**31 - 1),
    *map(epoch, ("2024-02-29 23:59:59", "2024-03-10 02:30", "2024-11-03 03:45")),
]


def test_days_hours_and_labels_use_utc(spark):
    df = make_df(spark, "dt long", [(ts,) for ts in TIMESTAMPS]).select(
        "dt",
        utc.day("dt"),
        utc.hour_start(utc.hour("dt")),
        *utc.hour_keys(utc.hour("dt")),
        utc.format_epoch("dt"),
        utc.is_weekend(utc.day("dt")),
    )
    for dt, *derived in collect_sorted_tuples(df):
        utc_time = datetime.fromtimestamp(dt, UTC)
        assert derived == [
            utc_time.date(),
            utc_time.replace(minute=0, second=0),
            f"{utc_time:%Y%m%d}",
            utc_time.hour + 1,
            f"{utc_time:%Y-%m-%d %H:%M:%S}",
            utc_time.isoweekday() > 5,
        ]


def test_format_and_parse_round_trip(spark):
    df = make_df(spark, "dt long", [(ts,) for ts in TIMESTAMPS])
    round_trip_df = df.withColumn("dt", utc.parse_epoch_seconds(utc.format_epoch("dt")))
    assert values(round_trip_df, "dt") == sorted(TIMESTAMPS)


def test_malformed_timestamps_parse_to_null(spark):
    invalid_strings = [None, *EDGE_TIMESTAMP_STRINGS, "2024-1-8 1:0:0"]
    invalid_strings += ["2024-12-18 10:00:60", "2024-12-18 10:00:00\n"]
    df = make_df(spark, "text string", [(text,) for text in invalid_strings])
    parsed_df = df.select(utc.parse_epoch_seconds("text"), utc.parse_date("text"))
    assert set(collect_sorted_tuples(parsed_df)) == {(None, None)}


def test_calendar_bounds_are_inclusive(spark):
    calendar = Calendar(date(2024, 2, 28), date(2024, 2, 29))
    first = epoch("2024-02-28")
    last = epoch("2024-02-29 23:59:59")
    df = make_df(
        spark, "dt long", [(first - 1,), (first,), (last,), (last + 1,), (None,)]
    )
    assert values(df.filter(calendar.covers(F.col("dt"))), "dt") == [first, last]
    assert values(df.filter(calendar.covers_text(utc.format_epoch("dt"))), "dt") == [
        first,
        last,
    ]


@pytest.mark.parametrize("last_day", [date(1999, 12, 31), date(2030, 1, 1)])
def test_calendar_rejects_out_of_range_length(last_day):
    with pytest.raises(ValueError, match=str(MAX_DAYS)):
        Calendar(date(2000, 1, 1), last_day)
