import random
from datetime import UTC, date, datetime, timedelta

import pytest

from notesift.functions.dates import DateWindow
from notesift.operators import addresses, feeds
from notesift.operators.components import connected_components
from notesift.schemas import EMAILS, ENROLLMENT_NOTES, MENTOR_NOTES
from notesift.sources.readers import create_local_df
from tests.support import at, make_df, rows, values, write_small_files


def test_date_window_defaults_to_yesterday():
    assert DateWindow.of(run_date="2024-03-01") == DateWindow.of(
        "2024-02-29", date(2024, 2, 29)
    )
    test_start_date = datetime.now(UTC).date()
    assert (
        test_start_date
        <= DateWindow.of().first + timedelta(days=1)
        <= datetime.now(UTC).date()
    )


@pytest.mark.parametrize(
    "days",
    [
        ("2023-02-30", "2023-03-01"),
        ("20230301", "2023-03-01"),
        ("2023-03-02", "2023-03-01"),
    ],
)
def test_date_window_rejects_invalid_dates(days):
    with pytest.raises(ValueError):
        DateWindow.of(*days)


def test_date_window_requires_both_start_and_end():
    with pytest.raises(ValueError, match="both"):
        DateWindow.of("2023-03-01")


def test_date_window_splits_into_contiguous_chunks():
    chunks = DateWindow.of("2022-06-01", "2023-06-01").split(6)
    assert [f"{chunk.first:%m-%d} {chunk.last:%m-%d}" for chunk in chunks] == [
        "06-01 07-31",
        "08-01 09-29",
        "09-30 11-28",
        "11-29 01-27",
        "01-28 03-28",
        "03-29 06-01",
    ]
    with pytest.raises(ValueError):
        DateWindow.of("2023-01-01", "2023-01-03").split(6)


def test_changed_notes_filter_uses_ninety_day_lookback(spark):
    timestamps = {
        "just in time": ("2023-03-03 00:00:00.000001", "2023-06-01 23:59:59.999999"),
        "at the cutoff": ("2023-03-03", "2023-06-01"),
        "edited today": ("2023-06-01", "2023-06-02"),
    }
    notes = [
        {"id": k, "created": at(c), "modified": at(m)}
        for k, (c, m) in timestamps.items()
    ]
    notes_df = make_df(spark, ENROLLMENT_NOTES, [*notes, {"id": "no times"}])
    changed_df = feeds.filter_changed_enrollment_notes(
        notes_df, DateWindow.of(run_date="2023-06-02")
    )
    assert values(changed_df, "id") == ["just in time"]


def test_date_filter_prunes_files_outside_window(spark, tmp_path):
    notes = [
        {"id": str(n), "created": at("2023-01-01") + timedelta(days=n)}
        for n in range(40)
    ]
    notes[39]["created"] = at("2023-01-03 12:00")
    notes_df = write_small_files(
        make_df(spark, MENTOR_NOTES, notes), tmp_path / "notes", rows_per_file=2
    )
    day_df = feeds.filter_date_window(
        notes_df, "created", DateWindow.of("2023-01-03", "2023-01-03")
    )
    empty_day_df = feeds.filter_date_window(
        notes_df, "created", DateWindow.of("2020-01-01", "2020-01-01")
    )
    # Corrupt a file outside both windows to verify that it is not read again.
    (tmp_path / "notes" / "part 20%.parquet").write_text("not Parquet")
    assert rows(day_df, "id") == [("2",), ("39",)]
    assert empty_day_df.collect() == []


def test_student_registry_supports_custom_columns_and_domain_aliases(spark):
    students_df = create_local_df(
        spark, [(9, "Ann@Old.test"), (4, "ann@new.test")], "nr int, mail string"
    )
    registry = addresses.StudentRegistry(
        students_df, "nr", ["mail"], {"@old.test": "@new.test"}
    )
    emails = [
        {
            "id": "in",
            "incoming": 1,
            "sender": "ANN@old.test",
            "recipient": "staff@new.test",
        },
        {"id": "out", "sender": "staff@new.test", "recipient": "ann@new.test"},
        {"id": "list", "incoming": 0, "recipient": "ann@new.test; bob@new.test"},
    ]
    attributed_df = addresses.attribute_emails(make_df(spark, EMAILS, emails), registry)
    assert rows(attributed_df, "id", "pidm", "type") == [
        ("in", 4, "Email from Student"),
        ("out", 4, "Email to Student"),
    ]


def test_connected_components_handles_chain_star_and_pairs_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    nodes = random.Random(3).sample(range(-5_000, 5_000), 3_000)
    chain = nodes[:1_500]
    star = nodes[1_500:2_500]
    pair_nodes = nodes[2_500:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        *pairs * 2,
    ]
    edges_df = create_local_df(spark, edges, "a long, b long")
    components_df = connected_components(edges_df, "a", "b", task_edges=400)
    expected_groups = [sorted(group) for group in (chain, star, *pairs)]
    assert rows(components_df) == sorted(
        (node, group[0]) for group in expected_groups for node in group[1:]
    )
