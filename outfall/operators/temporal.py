"""Temporal top-n joins: an as-of join for a key's latest items, and a range join for its top items in a time span.

Joining on the key and then ranking would pair every request for a hot key with that key's entire
history. Both joins here do a bounded amount of work per request, and partition each key's history by time so
that no single task receives all of it.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.functions.text import has_text
from outfall.functions.times import MICROS_PER_SECOND
from outfall.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    top_n_per_group,
    lookup_join,
)
from outfall.workspace import materialize

# Short enough to split a burst, and long enough that a year of one key's slices is a small table.
SLICE_SECONDS = 60

# Keys with more requests than this are hot keys. For other keys, each item is compared directly with every request.
_HOT_KEY_REQUEST_THRESHOLD = 32

# Number of child cells per parent cell in the time hierarchy.
_BRANCHING_FACTOR = 20


def asof_join_latest(
    df: DataFrame,
    output_col: str,
    history_df: DataFrame,
    join_key: Column,
    as_of: Column,
    n: int,
    slice_seconds: int = SLICE_SECONDS,
    asking: DataFrame | None = None,
    lookback: timedelta | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the ``n`` latest items in ``history_df`` matching ``join_key`` at or before ``as_of``.

    ``history_df`` has the columns ``key``, ``time``, ``sequence`` (a tiebreaker; higher is later) and ``item``.
    The array is sorted latest first, and is null if the key is null or empty or the time is null.
    ``asking`` is an optional DataFrame with the same keys and times as ``df`` that is cheaper to scan.
    Items more than ``lookback`` before a row's time may be omitted. Set ``distinct`` to deduplicate items.

    Keys with few requests retain only the last ``n`` items between consecutive requests, which fit in one sort
    regardless of history length. Only hot keys need the extra shuffles of :func:`_collect_preceding_by_slice`.
    """
    df, asking = (
        input_df.withColumns({"_key": join_key, "_time": F.unix_micros(as_of)})
        for input_df in (df, asking or df)
    )
    requests_df = asking.select("_key", "_time").filter(
        has_text(F.col("_key")) & F.col("_time").isNotNull()
    )
    items_df = history_df.filter(
        has_text(F.col("key")) & F.col("time").isNotNull()
    ).select(
        F.col("key").alias("_key"),
        F.unix_micros("time").alias("_time"),
        "sequence",
        "item",
    )
    timeline_df = _build_candidate_timeline(
        requests_df, items_df, n, lookback, distinct
    )
    cold_matches_df = _collect_preceding(
        timeline_df.filter(~F.col("is_busy")), ("_key",), n
    ).select("_key", "_time", "items")
    matches_df = cold_matches_df.unionByName(
        _collect_preceding_by_slice(timeline_df.filter("is_busy"), n, slice_seconds)
    )
    return lookup_join(
        df, matches_df.withColumnRenamed("items", output_col), ("_key", "_time")
    ).drop("_key", "_time")


def _build_candidate_timeline(
    requests_df: DataFrame,
    items_df: DataFrame,
    n: int,
    lookback: timedelta | None,
    distinct: bool,
) -> DataFrame:
    """Combine deduplicated requests with their candidate items, adding ``is_request`` and the hot key flag ``is_busy``."""
    time = F.col("_time")
    is_request = F.col("is_request")
    request_times_df = (
        top_n_per_group(requests_df, ("_key",), [time], _HOT_KEY_REQUEST_THRESHOLD + 1)
        .groupBy("_key")
        .agg(
            F.collect_set(time).alias("times"),
            (F.count("*") > _HOT_KEY_REQUEST_THRESHOLD).alias("is_busy"),
        )
    )
    timeline_df = lookup_join(
        items_df.unionByName(requests_df, allowMissingColumns=True),
        request_times_df,
        ["_key"],
        "inner",
    )

    # Among items with the same next request (or the same timestamp, for hot keys), only the latest n can match.
    next_request_time = F.array_min(
        F.filter("times", lambda request_time: request_time >= time)
    )
    timeline_df = timeline_df.withColumn(
        "due", F.when(F.col("is_busy"), time).otherwise(next_request_time)
    ).drop("times")
    age_micros = F.col("due") - time
    timeline_df = timeline_df.filter(
        age_micros.isNotNull()
        if lookback is None
        else age_micros <= lookback // timedelta(microseconds=1)
    )
    timeline_df = (timeline_df.distinct() if distinct else timeline_df).withColumn(
        "is_request", F.col("item").isNull()
    )
    latest_df = top_n_per_group(
        timeline_df, ("_key", "due", "is_request"), [time.desc(), F.desc("sequence")], n
    )
    return latest_df.filter(~is_request | (F.col("place") == 1)).drop("due", "place")


def _collect_preceding_by_slice(
    timeline_df: DataFrame, n: int, slice_seconds: int
) -> DataFrame:
    """Apply :func:`_collect_preceding` per time slice, for hot keys whose timeline may be too large for one task.

    Requests and items are sorted together within each slice, and each request collects the preceding items
    in its slice. A second pass, over a few rows per slice, adds the items from earlier slices.
    """
    slice_start = F.col("_time") - F.pmod("_time", slice_seconds * MICROS_PER_SECOND)
    timeline_df = timeline_df.withColumn("slice", slice_start).repartition(
        "_key", "slice"
    )
    within_slice_df = _collect_preceding(timeline_df, ("_key", "slice"), n).select(
        "_key", "slice", "_time", "items"
    )

    # Summarize each slice as its last n items plus, if it has any requests, one marker request just before its start.
    is_request = F.col("is_request")
    latest_first_window = Window.partitionBy("_key", "slice", is_request).orderBy(
        F.desc("_time"), F.desc("sequence")
    )
    summary_df = (
        timeline_df.withColumn("place", F.row_number().over(latest_first_window))
        .filter(F.col("place") <= F.when(is_request, 1).otherwise(n))
        .withColumn(
            "_time", F.when(is_request, F.col("slice") - 1).otherwise(F.col("_time"))
        )
    )
    prior_slices_df = _collect_preceding(summary_df, ("_key",), n).select(
        "_key", "slice", F.col("items").alias("earlier")
    )

    latest_items = F.slice(F.concat("items", "earlier"), 1, n)
    return lookup_join(within_slice_df, prior_slices_df, ("_key", "slice")).select(
        "_key", "_time", latest_items.alias("items")
    )


def _collect_preceding(
    timeline_df: DataFrame, partition_cols: Sequence[str], n: int
) -> DataFrame:
    """Return each request with up to ``n`` preceding ``items`` from its window partition, latest first."""
    window = Window.partitionBy(*partition_cols).orderBy(
        "_time", "is_request", "sequence"
    )
    lagged_items = [
        F.expr(f"lag(item, {offset}) IGNORE NULLS").over(window)
        for offset in range(1, n + 1)
    ]
    return timeline_df.withColumn(
        "items", F.array_compact(F.array(*lagged_items))
    ).filter("is_request")


def top_n_per_span(
    spans_df: DataFrame,
    items_df: DataFrame,
    n: int,
    longest_span: int,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the ``n`` smallest items with a matching key within each distinct span, ranked in ``place``.

    ``spans_df`` has the columns ``key``, ``first`` and ``last`` (inclusive epoch seconds, at most
    ``longest_span`` apart). ``items_df`` has ``key``, ``second`` and a sortable ``item``.

    Time is divided into blocks more than twice as long as any span, so most spans overlap only one. In sparse
    blocks, where few of a key's spans overlap, items are ranked directly for each span that contains them.

    Dense blocks are split into a hierarchy of increasingly wide cells, starting at one second. Each cell keeps only
    its ``n`` smallest items. A span is covered by the widest cells that fit inside it, which are always children
    of the cells containing its endpoints, so it joins to at most a few hundred items even for a hot key.

    Spark estimates the exploded blocks and cells to be no larger than the spans, and would collect them all to the
    driver to broadcast. So only the blocks are broadcast, to filter items early, and only up to ``max_broadcast_rows``.
    """
    widths = [1]
    while widths[-1] * _BRANCHING_FACTOR <= longest_span + 1:
        widths.append(widths[-1] * _BRANCHING_FACTOR)
    block_seconds = 2 * widths[-1] * _BRANCHING_FACTOR
    all_widths = F.lit(widths).cast("array<long>")
    width, first, last, second = map(F.col, ("width", "first", "last", "second"))
    parent_width = width * _BRANCHING_FACTOR

    def explode_endpoint_bins(seconds: Column | int) -> Column:
        return F.explode(
            F.array_distinct(F.array(F.floor(first / seconds), F.floor(last / seconds)))
        )

    def is_within_span(start: Column, seconds: Column) -> Column:
        return (start >= first) & (start + seconds - 1 <= last)

    # A block is dense if an item could fall in more spans than there are widths. This caps item copies at len(widths).
    block_window = Window.partitionBy("key", "block")
    span_blocks_df = materialize(
        spans_df.select("key", "first", "last")
        .dropna()
        .distinct()
        .withColumn("block", explode_endpoint_bins(block_seconds))
        .withColumn(
            "gap", first - F.lag(first, len(widths)).over(block_window.orderBy(first))
        )
        .withColumn(
            "is_crowded",
            F.count_if(F.col("gap") <= longest_span).over(block_window) > 0,
        )
        .drop("gap")
    )
    dense_df = span_blocks_df.filter("is_crowded")
    bounds_df = dense_df.groupBy("key", "block", "is_crowded").agg(
        F.min(first).alias("first"), F.max(last).alias("last")
    )
    search_ranges_df = span_blocks_df.filter("NOT is_crowded").unionByName(bounds_df)

    # Items are ranked per ``start`` to ``end`` range, which is a cell if ``width`` is set and a span otherwise.
    cell_start = second - F.pmod(second, width)
    exploded_items_df = (
        items_df.withColumn("block", F.floor(second / block_seconds))
        .join(
            broadcast_if_small(search_ranges_df, max_broadcast_rows), ["key", "block"]
        )
        .filter(second.between(first, last))
        .withColumn("width", F.explode_outer(F.when(F.col("is_crowded"), all_widths)))
        .withColumns(
            {
                "start": F.coalesce(cell_start, first),
                "end": F.coalesce(cell_start + width - 1, last),
            }
        )
        .select("key", "width", "start", "end", "item")
    )
    top_items_df = top_n_per_group(
        exploded_items_df, ("start", "end", "width", "key"), ["item"], n
    )

    parent_start = F.col("parent") * parent_width
    parent_cells_df = (
        dense_df.withColumn("width", F.explode(all_widths))
        .withColumn("parent", explode_endpoint_bins(parent_width))
        .filter(
            ~is_within_span(parent_start, parent_width)
            & (F.floor(parent_start / block_seconds) == F.col("block"))
        )
    )
    candidates_df = (
        top_items_df.withColumn("parent", F.floor(F.col("start") / parent_width))
        .join(parent_cells_df.hint("merge"), ["key", "width", "parent"], "left")
        .filter(width.isNull() | is_within_span(F.col("start"), width))
        .select(
            "key",
            F.coalesce(first, "start").alias("first"),
            F.coalesce(last, "end").alias("last"),
            "item",
        )
    )
    return top_n_per_group(candidates_df, ("first", "last", "key"), ["item"], n)
