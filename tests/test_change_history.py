"""Tests for version history and status durations against hand-computed values."""

from datetime import datetime

from duebook.changes import history
from tests.builders import change, changes, values


def test_version_history_supports_point_in_time_lookup(spark):
    feed = changes(
        spark,
        change(5, "A", "2025-07-09", "I", amount_paid=40),
        change(1, "A", "2025-07-01", "I"),
        change(2, "A", "2025-07-02", vendor_name="not tracked"),
        change(3, "A", "2025-07-03", amount_paid=40),
        change(3, "A", "2025-07-03", amount_paid=40),
        change(4, "A", "2025-07-05", "D"),
    )
    versions = history.build_version_history(feed)

    def get_version_numbers(day):
        return values(
            history.get_versions_as_of(versions, datetime(2025, 7, day)), "version_no"
        )

    assert [get_version_numbers(day) for day in (1, 2, 3, 5, 30)] == [
        [1],
        [1],
        [2],
        [],
        [3],
    ]


def test_dwell_times_ignore_dst_in_session_time_zone(spark):
    feed = changes(
        spark,
        change(1, "A", "2025-03-09 01:00:00.5", status="Blocked"),
        change(2, "A", "2025-03-09 02:30:00"),
    )
    assert sorted(values(history.status_dwell_times(feed))) == [
        ("Blocked", 1, 0, 5399, 5399, 5399),
        ("Open", 0, 1, None, None, None),
    ]


def test_transition_duration_is_measured_between_status_start_times(spark):
    feed = changes(
        spark,
        *[change(1, "A", "2025-07-01 00:00", "I")] * 2,
        change(2, "A", "2025-07-01 00:01", status=None),
        change(3, "A", "2025-07-01 00:02"),
        change(4, "A", "2025-07-01 00:03", status="Paid"),
        change(5, "B", "2025-07-01 00:00"),
        change(6, "B", "2025-07-01 00:01", "D"),
    )
    assert sorted(values(history.status_transitions(feed))) == [
        ("Open", "Deleted", 1, 60, 50),
        ("Open", "Paid", 1, 180, 50),
    ]
