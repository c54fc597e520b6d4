import random
from itertools import groupby

from plantflow.operators.history import validity_periods
from tests.factory import timestamp_at
from tests.support import assert_same_rows, create_dataframe


def test_validity_periods_match_sequential_reference(spark, large_tables):
    rng = random.Random(3)
    changes, expected = [], []
    for key in range(40):
        minutes = sorted(rng.sample(range(0, 600, 5), rng.randint(1, 60)))
        events = [
            (timestamp_at(1, minute / 60), rng.choice(["on", "on", "off", None]))
            for minute in minutes
        ]
        changes += [(key, time, state) for time, state in events]
        transitions = [
            next(group) for _, group in groupby(events, key=lambda event: event[1])
        ]
        end_times = [time for time, _ in transitions[1:]] + [None]
        expected += [
            (key, state, start, end)
            for (start, state), end in zip(transitions, end_times)
        ]

    changes_df = create_dataframe(
        spark, "key int, time timestamp_ntz, switch string", changes
    )
    assert_same_rows(validity_periods(changes_df, ["key"], "time"), expected)
