import random
from datetime import timedelta

import pytest

from notesift.operators.follow_ups import match_request_follow_ups, with_next_event
from notesift.rules.book import RuleBook
from notesift.rules.compose import every, make_leaf
from notesift.schemas import TAGGED
from notesift.sources.readers import create_local_df
from tests.support import at, make_df, get_physical_plan, rows, sentence


def test_request_matches_first_strictly_later_contact(spark):
    def make_request(source_id, pos, timestamp, text="What is due", **overrides):
        defaults = {
            "source": "EMAIL",
            "type": "Email from Student",
            "intent_type": "request",
        }
        return sentence(
            source_id, pos, text, createdatetime=at(timestamp), **defaults | overrides
        )

    # Daylight saving time starts on 2024-03-10 in the session time zone, skipping an hour.
    records = [
        make_request("a", 0, "2024-03-10 01:30"),
        make_request("a", 1, "2024-03-10 01:45", "A loan please"),
        make_request("a", 2, "2024-03-01", "A loan", intent_type="statement"),
        make_request("b", 0, "2024-03-10 04:00"),
        make_request("anonymous", 0, "2024-03-01", pidm=None),
        sentence("same instant", createdatetime=at("2024-03-10 01:30")),
        sentence("other student", createdatetime=at("2024-03-10 01:31"), pidm=2),
        sentence("m", createdatetime=at("2024-03-10 04:00")),
        sentence("z", createdatetime=at("2024-03-10 04:00"), source="ENROLLMENT"),
    ]
    rules = {
        name: every(make_leaf("Regex", "match", name.lower()))
        for name in ("LOAN", "DUE")
    }
    assert rows(
        match_request_follow_ups(
            make_df(spark, TAGGED, records), RuleBook.of(spark, rules)
        )
    ) == [
        ("a", 1, records[0]["createdatetime"], 2, ["DUE", "LOAN"])
        + ("ENROLLMENT", "z", at("2024-03-10 04:00"), pytest.approx(2.5)),
        ("b", 1, at("2024-03-10 04:00"), 1, ["DUE"], None, None, None, None),
    ]


def test_next_event_matches_brute_force_with_skewed_key(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(1)
    schema = "key int, createdatetime timestamp_ntz, id int"

    def make_random_rows(count: int) -> list[tuple]:
        timestamps = [
            None,
            *(at("1969-12-25") + timedelta(minutes=20 * n) for n in range(900)),
        ]
        keys = [None, *[1] * 20, *range(40)]
        return [(rng.choice(keys), rng.choice(timestamps), n) for n in range(count)]

    requests = make_random_rows(600)
    events = make_random_rows(900)
    input_dfs = (
        create_local_df(spark, records, schema) for records in (requests, events)
    )
    joined_df = with_next_event(*input_dfs, "key", "createdatetime")
    for key, timestamp, _, next_event in (result := joined_df.collect()):
        is_joinable = None not in (key, timestamp)
        later_events = [
            e[1:]
            for e in events
            if is_joinable and e[0] == key and e[1] and e[1] > timestamp
        ]
        assert next_event == min(later_events, default=None)
    assert len(result) == len(requests) and "NestedLoop" not in get_physical_plan(
        joined_df
    )
