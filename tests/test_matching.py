"""Tests that the file/topic stream-stream join salts hot keys, emits every match and evicts expired state."""

import json
from datetime import timedelta

import pytest

from farelake.schemas import MESSAGE
from farelake.sources.exports import SCHEMAS
from farelake.storage.append_table import AppendTable
from farelake.streaming.control import Pace, await_completion
from farelake.streaming.matching import ChannelMatches, BucketCountChangedError
from farelake.streaming.progress import get_state_metrics
from tests.comparison import to_sorted_tuples
from tests.samples import NEW_YEAR, make_df, trip_message, source_trip


class TripSources:
    """Source tables of JSON lines and topic messages, with each trip identified by its passenger count."""

    def __init__(self, folder):
        self.lines = AppendTable(folder / "lines", SCHEMAS["trip_json_lines"])
        self.messages = AppendTable(folder / "messages", MESSAGE)

    def deliver(self, day: int, file_trips: list[int], topic_trips: list[int]) -> None:
        timestamp = NEW_YEAR + timedelta(days=day)
        start_offset = 100 * day
        lines = [
            ("a.json", line_no, json.dumps(source_trip(trip)), timestamp)
            for line_no, trip in enumerate(file_trips, start_offset)
        ]
        messages = [
            (*trip_message(offset, trip)[:-1], timestamp)
            for offset, trip in enumerate(topic_trips, start_offset)
        ]
        for table, rows in ((self.lines, lines), (self.messages, messages)):
            table.append(make_df(table.spark, table.schema, rows), "test")

    def match(self, matches: ChannelMatches):
        await_completion(
            query := matches.start(
                self.lines.read_stream(), self.messages.read_stream(), Pace.ONCE
            )
        )
        return query


def test_salted_join_emits_each_pair_once(folder):
    sources = TripSources(folder)
    matches = ChannelMatches(folder / "matches")
    file_trips = [1] * 9 + [2] * 6 + [3]
    topic_trips = [1] * 6 + [2, 3, 4]
    sources.deliver(0, file_trips, topic_trips)
    matches.plan_lanes(
        sources.lines.read(), sources.messages.read(), copies_per_lane=3, sampled=1.0
    )
    assert to_sorted_tuples(matches.lanes.read(), "line_lanes", "message_lanes") == [
        (2, 1),
        (3, 2),
    ]

    sources.match(matches)
    expected_pairs = [
        (line_no, offset)
        for line_no, file_trip in enumerate(file_trips)
        for offset, topic_trip in enumerate(topic_trips)
        if file_trip == topic_trip
    ]
    assert to_sorted_tuples(matches.read(), "line_no", "msg_offset") == expected_pairs
    with pytest.raises(BucketCountChangedError):
        matches.plan_lanes(sources.lines.read(), sources.messages.read())


def test_join_state_is_retained_for_three_days_across_restarts_then_evicted(folder):
    sources = TripSources(folder)
    matches = ChannelMatches(folder / "matches")
    evicted_counts = []
    for day, file_trips, topic_trips in (
        (0, [1], [2]),
        (3, [3], [1]),
        (4, [2], [4]),
        (5, [5], [6]),
    ):
        sources.deliver(day, file_trips, topic_trips)
        evicted_counts.append(
            sources.match(matches).lastProgress.stateOperators[0].numRowsRemoved
        )
    assert to_sorted_tuples(matches.read(), "line_no", "msg_offset", "lag_ms") == [
        (0, 300, -3 * 24 * 3_600_000)
    ]
    assert evicted_counts == [0, 0, 0, 2]


def test_dropped_late_records_are_counted(folder):
    sources = TripSources(folder)
    matches = ChannelMatches(folder / "matches")
    for day in (9, 10, 0):
        sources.deliver(day, [day], [day])
        query = sources.match(matches)
    assert get_state_metrics(query)["dropped_as_late"] == 2
