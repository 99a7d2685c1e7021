"""Enrich anomaly events with configuration changes, API calls, account costs and traffic.

``events`` must have ``resource_id`` and ``event_time`` columns. Events with no matching context are retained.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.amounts import total, two_decimals
from outfall.functions.identifiers import bucket_name, resource_name
from outfall.functions.text import fill_template, has_text
from outfall.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    start_timestamp,
    utc_date,
    format_utc_timestamp,
)
from outfall.operators.billing import COST_COLUMN, COST_KEYS, normalize_billing
from outfall.operators.flows import egress_flows
from outfall.operators.joins import lookup_join
from outfall.operators.temporal import top_n_per_span, asof_join_latest
from outfall.workspace import materialize

MAX_CONTEXT_ROWS = 5
CALL_LOOKBACK = timedelta(days=1)
COST_LOOKBACK_DAYS = 3

# Heading and line template for each section of the context text.
_CHANGES_SECTION = (
    "--- AWS Config Recent Changes ---",
    "Timestamp: {time}, ChangeType: {change_type}, Status: {status}",
)
_CALLS_SECTION = (
    "--- AWS CloudTrail Recent Events ---",
    "EventTime: {time}, EventName: {event_name}, User: {username}",
)
_COSTS_SECTION = (
    "--- AWS Cost Explorer Snapshot ---",
    "Date: {date}, Total Cost: {total} USD",
)
_SNIPPETS_HEADING = "--- Raw Log Snippets ---"
_FLOW_SNIPPET = "Flow: {start_epoch} {interface_id} {dstaddr} {dstport} {bytes}"
_REQUEST_SNIPPET = "Request: {line}"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, since monitors can deliver an event more than once."""
    return events.dropDuplicates(["event_id"])


def _select_event_keys(
    events: DataFrame, join_keys: tuple[str, ...] = ("resource_id",)
) -> DataFrame:
    """Select distinct event IDs, join keys and event times to avoid shuffling event details."""
    return events.select("event_id", *join_keys, "event_time").distinct()


def _filter_by_lookback(
    array_column: str, time_field: str, lookback: timedelta
) -> Column:
    cutoff_micros = F.unix_micros("event_time") - lookback // timedelta(microseconds=1)
    return F.filter(
        array_column, lambda item: F.unix_micros(item[time_field]) >= cutoff_micros
    )


def with_recent_changes(
    events: DataFrame,
    history: DataFrame,
    n: int = MAX_CONTEXT_ROWS,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Add ``changes``: the resource's ``n`` latest configuration changes at or before the event."""
    changes = history.select(
        F.col("resource_id").alias("key"),
        F.col("capture_time").alias("time"),
        F.col("change_id").alias("sequence"),
        F.struct("change_id", "capture_time", "change_type", "status").alias("item"),
    )
    events = asof_join_latest(
        events,
        "changes",
        changes,
        F.col("resource_id"),
        F.col("event_time"),
        n,
        lookback=lookback,
    )
    return (
        events
        if lookback is None
        else events.withColumn(
            "changes", _filter_by_lookback("changes", "capture_time", lookback)
        )
    )


def with_recent_calls(
    events: DataFrame,
    audit: DataFrame,
    n: int = MAX_CONTEXT_ROWS,
    lookback: timedelta = CALL_LOOKBACK,
    asking: DataFrame | None = None,
) -> DataFrame:
    """Add ``calls``: the ``n`` latest API calls in the event's ``lookback`` window, matched by resource name."""
    calls = audit.select(
        F.col("resource_name").alias("key"),
        F.col("event_time").alias("time"),
        F.col("audit_id").alias("sequence"),
        F.struct(
            "audit_id", F.col("event_time").alias("call_time"), "event_name", "username"
        ).alias("item"),
    )
    join_key = resource_name(F.col("resource_id"))
    event_time = F.col("event_time")
    events = asof_join_latest(
        events,
        "calls",
        calls,
        join_key,
        event_time,
        n,
        asking=asking,
        lookback=lookback,
        distinct=True,
    )
    return events.withColumn(
        "calls", _filter_by_lookback("calls", "call_time", lookback)
    )


def _sum_daily_account_costs(billing: DataFrame) -> DataFrame:
    line_items = normalize_billing(billing).dropna(subset=["account_id", "usage_date"])
    return line_items.groupBy("account_id", F.col("usage_date").alias("cost_date")).agg(
        total("blended_cost").alias("total")
    )


def with_account_costs(
    events: DataFrame, billing: DataFrame, days: int = COST_LOOKBACK_DAYS
) -> DataFrame:
    """Add ``costs``: the account's non-null daily totals for the ``days`` ending on the event date, oldest first."""
    event_dates = F.explode(
        F.array(*(F.date_add("cost_date", offset) for offset in range(days)))
    )
    recent_costs = (
        _sum_daily_account_costs(billing)
        .filter(F.col("total").isNotNull())
        .withColumn("_event_date", event_dates)
        .groupBy("account_id", "_event_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("cost_date", "total"))).alias("costs")
        )
    )
    events = events.withColumn("_event_date", utc_date(F.col("event_time")))
    return lookup_join(events, recent_costs, ["account_id", "_event_date"]).drop(
        "_event_date"
    )


def explode_by_recency(events: DataFrame, array_column: str) -> DataFrame:
    """Explode a latest-first array into one row per event and item. Events without items get one row of nulls."""
    exploded = events.select(
        "event_id", F.posexplode_outer(array_column).alias("index", "item")
    )
    return exploded.select("event_id", (F.col("index") + 1).alias("recency"), "item.*")


def recent_config_changes(
    events: DataFrame,
    history: DataFrame,
    n: int = MAX_CONTEXT_ROWS,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Return the result of :func:`with_recent_changes` as one row per event and change."""
    return explode_by_recency(
        with_recent_changes(_select_event_keys(events), history, n, lookback), "changes"
    )


def recent_audit_events(
    events: DataFrame,
    audit: DataFrame,
    n: int = MAX_CONTEXT_ROWS,
    lookback: timedelta = CALL_LOOKBACK,
) -> DataFrame:
    """Return the result of :func:`with_recent_calls` as one row per event and call."""
    return explode_by_recency(
        with_recent_calls(_select_event_keys(events), audit, n, lookback), "calls"
    )


def cost_context(
    events: DataFrame, billing: DataFrame, days: int = COST_LOOKBACK_DAYS
) -> DataFrame:
    """Return the account's total cost, or null, per event and date for the ``days`` ending on the event date."""
    event_date = utc_date(F.col("event_time"))
    cost_dates = F.when(
        event_date.isNotNull(),
        F.array(*(F.date_sub(event_date, offset) for offset in range(days))),
    )
    lookup_keys = _select_event_keys(events, ("account_id",)).withColumn(
        "cost_date", F.explode_outer(cost_dates)
    )
    joined = lookup_join(
        lookup_keys, _sum_daily_account_costs(billing), ["account_id", "cost_date"]
    )
    return joined.select(
        "event_id", "cost_date", F.col("total").alias("total_cost_usd")
    )


def _event_window_bounds(seconds: int) -> tuple[Column, Column]:
    """Return the first and last whole epoch seconds within ``seconds`` of an event."""
    event_epoch = F.unix_seconds("event_time")
    has_fraction = (F.unix_micros("event_time") % MICROS_PER_SECOND != 0).cast("int")
    return event_epoch + has_fraction - seconds, event_epoch + seconds


def _event_day_bounds() -> tuple[Column, Column]:
    """Return the first and last epoch seconds of an event's UTC date."""
    day_start = F.unix_seconds(start_timestamp(utc_date(F.col("event_time"))))
    return day_start, day_start + SECONDS_PER_DAY - 1


def _top_n_per_event(
    event_keys: DataFrame,
    join_key: Column,
    items: DataFrame,
    seconds: int | None,
    n: int,
) -> DataFrame:
    """Return the first ``n`` items, ranked in ascending order, that match each event's ``join_key``.

    Items must fall within ``seconds`` of the event, or on the same UTC date if ``seconds`` is None.
    """
    start, end = (
        _event_day_bounds() if seconds is None else _event_window_bounds(seconds)
    )
    spans = event_keys.select(
        "event_id", join_key.alias("key"), start.alias("first"), end.alias("last")
    )
    top_items = top_n_per_span(
        spans.dropna(),
        items,
        n,
        longest_span=SECONDS_PER_DAY if seconds is None else 2 * seconds,
    )
    return lookup_join(spans, top_items, ["key", "first", "last"])


def _get_largest_flows(
    event_keys: DataFrame, flow_logs: DataFrame, seconds: int | None, n: int
) -> DataFrame:
    instance_id = resource_name(F.col("resource_id"))
    sort_key = F.struct(
        (-F.col("bytes")).alias("negated_bytes"),
        "start_epoch",
        "interface_id",
        "dstaddr",
        F.col("dstport").isNull().alias("no_port"),
        "dstport",
    )
    items = egress_flows(flow_logs).select(
        F.col("instance_id").alias("key"),
        F.col("start_epoch").alias("second"),
        sort_key.alias("item"),
    )
    return _top_n_per_event(
        event_keys, F.when(~instance_id.isin("", "-"), instance_id), items, seconds, n
    ).select(
        "event_id",
        "place",
        *(
            f"item.{name}"
            for name in ("start_epoch", "interface_id", "dstaddr", "dstport")
        ),
        (-F.col("item.negated_bytes")).alias("bytes"),
    )


def flow_context(
    events: DataFrame,
    flow_logs: DataFrame,
    seconds: int = SECONDS_PER_HOUR,
    n: int = MAX_CONTEXT_ROWS,
) -> DataFrame:
    """Return the ``n`` largest egress flows from each event's instance that start within ``seconds`` of the event."""
    return _get_largest_flows(_select_event_keys(events), flow_logs, seconds, n)


def log_snippets(
    events: DataFrame,
    flow_logs: DataFrame,
    requests: DataFrame,
    seconds: int | None = SECONDS_PER_HOUR,
    n: int = MAX_CONTEXT_ROWS,
) -> DataFrame:
    """Format each event's ``n`` largest flows and bucket requests as ``snippet_text``, with a count of each.

    Records must fall within ``seconds`` of the event, or on the same UTC date if ``seconds`` is None.
    ``requests`` must include the raw log lines.
    """
    event_keys = materialize(_select_event_keys(events))
    sort_key = F.struct(
        (-F.col("bytes_sent")).alias("negated_bytes"),
        "request_time",
        "object_key",
        "line_no",
        "line",
    )
    items = requests.select(
        F.col("target").alias("key"),
        F.unix_seconds("request_time").alias("second"),
        sort_key.alias("item"),
    )
    top_flows = _get_largest_flows(event_keys, flow_logs, seconds, n)
    top_requests = _top_n_per_event(
        event_keys, bucket_name(F.col("resource_id")), items, seconds, n
    )
    request_lines = top_requests.select("event_id", "place", "item.line")

    def format_snippets(df: DataFrame, section: int, template: str) -> DataFrame:
        text = fill_template(
            f"{template}\n", {name: F.col(name) for name in df.columns}
        )
        snippet = F.struct(F.lit(section).alias("section"), "place", text.alias("text"))
        return df.select(
            "event_id", F.when(F.col("place").isNotNull(), snippet).alias("snippet")
        )

    body = F.array_join(F.sort_array(F.collect_list("snippet"))["text"], "")
    return (
        format_snippets(top_flows, 0, _FLOW_SNIPPET)
        .union(format_snippets(request_lines, 1, _REQUEST_SNIPPET))
        .groupBy("event_id")
        .agg(
            F.count_if(F.col("snippet.section") == 0).cast("int").alias("flow_count"),
            F.count_if(F.col("snippet.section") == 1)
            .cast("int")
            .alias("request_count"),
            F.when(body == "", "")
            .otherwise(F.concat(F.lit(f"{_SNIPPETS_HEADING}\n"), body))
            .alias("snippet_text"),
        )
    )


def with_context_text(
    events: DataFrame, history: DataFrame, audit: DataFrame, billing: DataFrame
) -> DataFrame:
    """Deduplicate events and add ``context_text`` with sections for changes, calls and costs, omitting empty ones."""

    def format_section(
        array_column: str, layout: tuple[str, str], get_values
    ) -> Column:
        heading, template = layout
        lines = F.transform(
            array_column, lambda item: fill_template(f"{template}\n", get_values(item))
        )
        return F.when(
            F.array_size(array_column) > 0,
            F.concat(F.lit(f"{heading}\n"), F.array_join(lines, "")),
        )

    def get_change_values(change: Column) -> dict[str, Column]:
        return {
            "time": format_utc_timestamp(change.capture_time),
            "change_type": change.change_type,
            "status": change.status,
        }

    def get_call_values(call: Column) -> dict[str, Column]:
        return {
            "time": format_utc_timestamp(call.call_time),
            "event_name": call.event_name,
            "username": call.username,
        }

    def get_cost_values(daily_cost: Column) -> dict[str, Column]:
        return {"date": daily_cost.cost_date, "total": two_decimals(daily_cost.total)}

    text = F.concat_ws(
        "\n",
        format_section("changes", _CHANGES_SECTION, get_change_values),
        format_section("calls", _CALLS_SECTION, get_call_values),
        format_section("costs", _COSTS_SECTION, get_cost_values),
    )
    event_keys = materialize(_select_event_keys(events, ("resource_id", "account_id")))
    enriched = with_account_costs(
        with_recent_calls(
            with_recent_changes(event_keys, history), audit, asking=event_keys
        ),
        billing,
    )
    context_texts = enriched.select("event_id", text.alias("context_text"))
    return (
        deduplicate_events(events)
        .join(context_texts, "event_id")
        .select(*events.columns, "context_text")
    )


def change_evidence(
    outliers: DataFrame, history: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return high-cost outliers with same-day change and API call counts, and the latest change as of end of day."""
    resource_id = F.col("resource_id")
    end_of_day = F.timestamp_micros(
        F.unix_micros(start_timestamp(F.date_add("usage_date", 1))) - 1
    )
    high_outliers = outliers.filter("side = 'high' AND usage_date IS NOT NULL").select(
        *COST_KEYS,
        COST_COLUMN,
        end_of_day.alias("event_time"),
        resource_name(resource_id).alias("resource_name"),
    )
    change_counts = (
        history.filter(has_text(resource_id))
        .groupBy("resource_id", utc_date(F.col("capture_time")).alias("usage_date"))
        .agg(F.count("*").alias("changes_that_day"))
    )
    call_counts = (
        audit.filter(has_text(F.col("resource_name")))
        .groupBy("resource_name", utc_date(F.col("event_time")).alias("usage_date"))
        .agg(F.count_distinct("audit_id").alias("calls_that_day"))
    )
    high_outliers = lookup_join(
        with_recent_changes(high_outliers, history, n=1),
        change_counts,
        ["resource_id", "usage_date"],
    )
    high_outliers = lookup_join(
        high_outliers, call_counts, ["resource_name", "usage_date"]
    )
    last_change = F.get("changes", 0)
    return high_outliers.select(
        *COST_KEYS,
        COST_COLUMN,
        F.zeroifnull("changes_that_day").alias("changes_that_day"),
        F.zeroifnull("calls_that_day").alias("calls_that_day"),
        last_change["change_id"].alias("last_change_id"),
        last_change["capture_time"].alias("last_change_time"),
    )
