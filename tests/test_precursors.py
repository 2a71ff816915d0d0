"""Tests for precursor topic detection against hand-computed results."""

from datetime import timedelta

import pytest

from notesift.operators.topic_reports import find_precursor_topics
from notesift.schemas import TAGGED
from tests.support import assert_same_rows, at, make_df, get_physical_plan, sentence

# Daylight saving time started in America/Denver ten days before this timestamp.
ONSET = at("2024-03-20 02:30")
MOMENT = timedelta(microseconds=1)
MONTH = timedelta(days=30)


def make_mention(pidm: int | None, lead_time: timedelta, *topics: str) -> dict:
    return sentence(pidm=pidm, createdatetime=ONSET - lead_time, topics=list(topics))


@pytest.mark.parametrize("zone", ["UTC", "America/Denver"])
def test_lookback_window_boundaries(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    mentions = [
        *(make_mention(pidm, timedelta(), "LEAVING") for pidm in (1, 2, 3, 4, None)),
        make_mention(1, MONTH, "MONEY"),
        make_mention(2, MONTH + MOMENT, "MONEY"),
        make_mention(3, timedelta(), "MONEY"),
        make_mention(3, -MOMENT, "LEAVING"),
        make_mention(4, timedelta(days=20), "MONEY"),
        make_mention(4, timedelta(days=10), "MONEY", "HEALTH"),
        make_mention(None, MOMENT, "MONEY"),
    ]
    assert_same_rows(
        find_precursor_topics(make_df(spark, TAGGED, mentions * 2)).collect(),
        [
            ("HEALTH", "MONEY", 1, 1, 1.0, 10.0),
            ("LEAVING", "HEALTH", 1, 4, 0.25, 10.0),
            ("LEAVING", "MONEY", 2, 4, 0.5, 20.0),
        ],
    )


def test_skewed_student_key_is_salted(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    mentions = [
        make_mention(1, timedelta(hours=12, minutes=n), "MONEY") for n in range(5_000)
    ]
    result_df = find_precursor_topics(
        make_df(spark, TAGGED, [*mentions, make_mention(1, timedelta(), "LEAVING")])
    )
    assert_same_rows(result_df.collect(), [("LEAVING", "MONEY", 1, 1, 1.0, 0.5)])
    assert "_salt" in get_physical_plan(result_df)
