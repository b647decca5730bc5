"""Test the sliding-window operator against a brute-force loop over every window."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gapscout.operators.quantiles import MAX_COLLECTED_ROWS, median, percentile
from gapscout.operators.windows import SlidingWindows, WindowAggregationSpec
from gapscout.session import session_settings
from tests.helpers import assert_same_rows, time_from_noon, create_df

WINDOWS = SlidingWindows(minutes=3)
SUMMARY = WindowAggregationSpec(
    {"mid": median("value"), "p10": percentile("value", 10)},
    {"total": "value"},
    latest=["tag"],
)
SCHEMA = "id string, event_time timestamp, tag string, value double, cutoff timestamp"


def make_skewed_rows() -> list[tuple]:
    """Generate rows with one hot key, duplicates, tied timestamps, nulls and events on window boundaries."""
    rng = random.Random(9)
    rows = []
    for _ in range(400):
        event_time = time_from_noon(seconds=rng.randrange(-40, 80) * 30)
        value = rng.choice([None, 0.0, -2.5, rng.uniform(-9, 9)])
        cutoff = event_time - timedelta(seconds=rng.choice([0, 60, 150, 600]))
        rows.append(
            (
                rng.choice(["busy"] * 4 + ["calm", ""]),
                event_time,
                rng.choice("abc"),
                value,
                cutoff,
            )
        )
    return [
        *rows,
        *rows[:20],
        (
            "unmeasured",
            time_from_noon(days=-20500),
            "a",
            None,
            time_from_noon(days=-20501),
        ),
    ]


def brute_force_windows(rows: list[tuple], with_cutoff: bool) -> list[dict]:
    events_by_window = {}
    for key, event_time, tag, value, cutoff in rows:
        for offset_minutes in range(WINDOWS.minutes):
            window_start = event_time.replace(second=0) - timedelta(
                minutes=offset_minutes
            )
            if window_start > cutoff or not with_cutoff:
                events_by_window.setdefault((key, window_start), []).append(
                    (event_time, tag, value)
                )
    expected = []
    for (key, window_start), events in events_by_window.items():
        values = sorted(value for _, _, value in events if value is not None)
        expected.append(
            {
                "id": key,
                "window_start": window_start,
                "tag": max((event_time, tag) for event_time, tag, _ in events)[1],
                "total": float(sum(values)),
                "mid": statistics.median(values) if values else None,
                "p10": values[len(values) // 10] if values else None,
            }
        )
    return expected


@pytest.mark.parametrize(
    ("max_gathered_rows", "windows_per_span", "with_cutoff"),
    [
        (MAX_COLLECTED_ROWS, 10, False),
        (MAX_COLLECTED_ROWS, 1, True),
        (25, 10, True),
        (0, 7, False),
    ],
)
def test_window_aggregates_match_brute_force_on_every_execution_path(
    spark, max_gathered_rows, windows_per_span, with_cutoff
):
    rows = make_skewed_rows()
    input_df = create_df(spark, SCHEMA, rows).select(
        "*", WINDOWS.span(windows_per_span)
    )
    actual_df = WINDOWS.summarize(
        input_df,
        "id",
        SUMMARY,
        F.col("cutoff") if with_cutoff else None,
        max_gathered_rows,
    )
    expected = brute_force_windows(rows, with_cutoff)
    # Use a small Arrow batch size so that most spans cross a batch boundary.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(actual_df.select(*expected[0]), expected)


def test_empty_input_produces_no_windows(spark):
    assert WINDOWS.summarize(
        create_df(spark, SCHEMA, []).select("*", WINDOWS.span(10)), "id", SUMMARY
    ).isEmpty()
