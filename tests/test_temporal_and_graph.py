"""Compare temporal joins and graph search with brute-force results on random data skewed toward one key."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from outfall.operators import context
from outfall.operators.graph import find_nearest_origins
from outfall.operators.temporal import top_n_per_span, asof_join_latest
from tests.builders import at, api_call, config_change, event, make_dataframe, values

KEYS = ["hot"] * 6 + ["warm", "warm", "rare", "", None]


@pytest.mark.parametrize(
    ("n", "slice_seconds"), [(5, 7), (5, 100), (5, 10_000), (1, 30)]
)
def test_asof_join_latest_matches_brute_force(spark, n, slice_seconds):
    rng = random.Random(n + slice_seconds)
    history = [
        (rng.choice(KEYS), rng.choice([None, *range(-200, 200)]), sequence)
        for sequence in range(300)
    ]
    requests = [
        (request_id, rng.choice([*KEYS, "new"]), rng.choice([None, *range(-220, 220)]))
        for request_id in range(300)
    ]

    def get_expected_items(key, request_time):
        candidates = [
            (item_time, sequence)
            for item_key, item_time, sequence in history
            if key and item_key == key and item_time is not None
        ]
        return [
            sequence
            for item_time, sequence in sorted(candidates, reverse=True)
            if request_time is not None and item_time <= request_time
        ][:n]

    items_df = spark.createDataFrame(history, "key string, second int, sequence int")
    items_df = items_df.select(
        "key",
        F.timestamp_seconds("second").alias("time"),
        "sequence",
        F.col("sequence").alias("item"),
    )
    requests_df = spark.createDataFrame(requests, "id int, key string, second int")
    result_df = asof_join_latest(
        requests_df,
        "latest",
        items_df,
        F.col("key"),
        F.timestamp_seconds("second"),
        n,
        slice_seconds,
    )
    assert [
        (request_id, items or [])
        for request_id, items in values(result_df, "id", "latest")
    ] == [
        (request_id, get_expected_items(key, request_time))
        for request_id, key, request_time in requests
    ]


def test_recent_calls_match_brute_force_with_duplicates_and_skewed_keys(spark):
    rng = random.Random(5)
    resource_ids = [*KEYS, *(f"i-{index}" for index in range(10))]

    def to_timestamp(minute):
        return minute and at("2025-01-07") + timedelta(minutes=minute)

    call_specs = [
        (audit_id, rng.choice(resource_ids), rng.choice([None, *range(1, 300)]))
        for audit_id in range(2000)
    ]
    event_specs = [
        (event_id, rng.choice(resource_ids), rng.choice([None, *range(1, 300, 7)]))
        for event_id in range(300)
    ]

    def get_expected_audit_ids(resource_id, minute):
        candidates = [
            (call_minute, audit_id)
            for audit_id, call_resource_id, call_minute in call_specs
            if resource_id
            and call_resource_id == resource_id
            and call_minute
            and minute
        ]
        return [
            audit_id
            for call_minute, audit_id in sorted(candidates, reverse=True)
            if minute - 15 <= call_minute <= minute
        ][:5]

    calls = [
        api_call(audit_id, "2025-01-07", resource_id, event_time=to_timestamp(minute))
        for audit_id, resource_id, minute in call_specs
    ]
    events = [
        event(event_id, resource_id=resource_id, event_time=to_timestamp(minute))
        for event_id, resource_id, minute in event_specs
    ]
    result_df = context.with_recent_calls(
        make_dataframe(spark, "workflow_events", events + events[::3]),
        make_dataframe(spark, "audit_events", calls + calls[::2]),
        lookback=timedelta(minutes=15),
    )
    assert values(result_df, "event_id", "calls.audit_id") == [
        (
            event_id,
            (
                get_expected_audit_ids(resource_id, minute)
                if resource_id and minute
                else None
            ),
        )
        for event_id, resource_id, minute in sorted(
            event_specs + event_specs[::3], key=lambda row: row[0]
        )
    ]


@pytest.mark.parametrize("event_count", [0, 1, 32, 33])
def test_recent_changes_preserve_duplicates_regardless_of_event_count(
    spark, event_count
):
    changes = [
        config_change(1, "2025-01-07 12:00"),
        *[config_change(2, "2020-01-01")] * 2,
        config_change(3, "2025-01-07 12:00:00.000001"),
    ]
    events_df = make_dataframe(spark, "workflow_events", map(event, range(event_count)))
    for history, expected in ((changes, [1, 2, 2]), ([], [])):
        result_df = context.with_recent_changes(
            events_df, make_dataframe(spark, "config_history", history)
        )
        assert values(result_df, "changes.change_id") == [expected] * event_count


@pytest.mark.parametrize("longest", [0, 19, 399, 7200])
def test_top_n_per_span_matches_brute_force(spark, longest):
    rng = random.Random(longest)
    max_offset = 2 * longest + 10
    items = [
        (rng.choice(KEYS), rng.randint(-max_offset, max_offset), rng.randrange(200))
        for _ in range(1500)
    ]
    starts = [0, *(rng.randint(-max_offset, max_offset) for _ in range(200))]
    spans = [
        (rng.choice(KEYS), start, start + length)
        for start in starts
        for length in (longest, rng.randint(0, longest))
    ]

    expected = [
        (key, start, end, item, rank)
        for key, start, end in set(spans)
        if key is not None
        for rank, item in enumerate(
            sorted(i for k, second, i in items if k == key and start <= second <= end)[
                :5
            ],
            1,
        )
    ]
    result_df = top_n_per_span(
        spark.createDataFrame(spans, "key string, first long, last long"),
        spark.createDataFrame(items, "key string, second long, item int"),
        5,
        longest,
    )
    assert values(result_df) == sorted(expected)


@pytest.mark.parametrize("broadcast_cells", [0, 1000])
def test_top_n_per_span_matches_brute_force_with_sparse_and_dense_spans(
    spark, broadcast_cells
):
    rng = random.Random(7)
    items = [
        (rng.choice(KEYS), rng.randrange(-200_000, 200_000, 10), rng.randrange(500))
        for _ in range(8000)
    ]
    items += items[::4]
    starts = (rng.randrange(-200_000, 200_000, 100) for _ in range(250))
    spans = [
        (
            rng.choice(KEYS),
            start,
            start + rng.choice([-1, 0, 19, 399, 7200, 7200, 7200]),
        )
        for start in starts
    ]

    expected = [
        (key, start, end, item, rank)
        for key, start, end in set(spans)
        if key is not None
        for rank, item in enumerate(
            sorted(i for k, second, i in items if k == key and start <= second <= end)[
                :5
            ],
            1,
        )
    ]
    null_bound_spans = [("hot", None, 100), ("hot", 100, None), ("warm", None, None)]
    spans_df = spark.createDataFrame(
        spans + spans[::3] + null_bound_spans, "key string, first long, last long"
    )
    items_df = spark.createDataFrame(
        [*items, ("hot", None, -1)], "key string, second long, item int"
    )
    assert values(
        top_n_per_span(spans_df, items_df, 5, 7200, broadcast_cells)
    ) == sorted(expected)
    assert (
        values(top_n_per_span(spans_df.limit(0), items_df, 5, 7200, broadcast_cells))
        == []
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_nearest_origins_match_bellman_ford(spark, broadcast_nodes):
    rng = random.Random(3)
    long_chain = [(0, 100), *((node, node + 1) for node in range(100, 400))]
    # Add branches, a shortcut and a cycle deep in the chain, plus a cycle unreachable from any origin.
    long_chain += [
        (120, 500),
        (500, 300),
        (350, 130),
        (17, 600),
        *((node, node + 1) for node in range(600, 640)),
    ]
    long_chain += [(640, 141), (900, 901), (901, 902), (902, 900), (902, 200)]
    edges = [
        (rng.randrange(60), rng.randrange(60)) for _ in range(100)
    ] + long_chain * 2
    origins = [0, 5, 5, 17]

    nearest_by_node = {origin: (0, origin) for origin in origins}
    for _ in edges:
        for node, neighbour in edges:
            if node in nearest_by_node:
                candidate = (nearest_by_node[node][0] + 1, nearest_by_node[node][1])
                nearest_by_node[neighbour] = min(
                    nearest_by_node.get(neighbour, candidate), candidate
                )

    result_df = find_nearest_origins(
        spark.createDataFrame([(origin,) for origin in origins], "node int"),
        spark.createDataFrame(edges, "node int, neighbour int"),
        broadcast_nodes,
    )
    assert values(result_df) == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )
