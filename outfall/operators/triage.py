"""Route anomaly events to remediation, analysis or manual review."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfall.functions.identifiers import bucket_name
from outfall.functions.text import has_text
from outfall.operators import alerts
from outfall.operators.remediation import (
    REMEDIATE_BUCKET,
    REMEDIATE_SECURITY_GROUP,
    PUBLIC_ACCESS_FLAGS,
    build_remediation_plan,
)

ANALYZE = "analyze"
MANUAL_REVIEW = "manual_review"

# Maps each anomaly type to its route. Unlisted types default to manual review.
ROUTES = {
    "S3_Public_Access": REMEDIATE_BUCKET,
    "OverlyPermissive_SecurityGroup": REMEDIATE_SECURITY_GROUP,
    "High_Data_Transfer_EC2": ANALYZE,
}


def route_anomalies(events: DataFrame, routes: Mapping[str, str] = ROUTES) -> DataFrame:
    """Add a ``route`` column based on each event's ``anomaly_type``."""
    route_map = F.create_map(*map(F.lit, chain.from_iterable(routes.items()))).cast(
        "map<string,string>"
    )
    return events.withColumn(
        "route",
        F.coalesce(F.try_element_at(route_map, "anomaly_type"), F.lit(MANUAL_REVIEW)),
    )


def filter_by_route(
    events: DataFrame, route: str, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Return events whose type is explicitly mapped to ``route``, using a filter that supports predicate pushdown."""
    return events.filter(
        F.col("anomaly_type").isin(
            [anomaly_type for anomaly_type in routes if routes[anomaly_type] == route]
        )
    )


def triage(
    events: DataFrame, security_groups: DataFrame, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Route and process each event, adding ``route``, ``outcome``, ``subject`` and ``message``.

    Events routed to remediation also include the remaining remediation plan columns.
    """
    route = F.col("route")
    requests = route_anomalies(events, routes).withColumn(
        "action", F.when(~route.isin(ANALYZE, MANUAL_REVIEW), route)
    )
    needs_analysis = route == ANALYZE
    needs_review = route == MANUAL_REVIEW
    return build_remediation_plan(requests, security_groups).withColumns(
        {
            "outcome": F.when(needs_analysis, "analysis_requested")
            .when(needs_review, "notified")
            .otherwise(F.col("status")),
            "subject": F.when(
                needs_analysis, alerts.render_event_template(alerts.QUEUED.subject)
            )
            .when(
                needs_review, alerts.render_event_template(alerts.MANUAL_REVIEW.subject)
            )
            .otherwise(F.col("subject")),
            "message": F.when(
                needs_analysis, alerts.render_event_template(alerts.QUEUED.message)
            )
            .when(
                needs_review, alerts.render_event_template(alerts.MANUAL_REVIEW.message)
            )
            .otherwise(alerts.append_details(F.col("message"))),
        }
    )


def build_alert_messages(
    events: DataFrame,
    analyses: DataFrame | None = None,
    routes: Mapping[str, str] = ROUTES,
) -> DataFrame:
    """Build an alert (``kind``, ``subject``, ``message``) for each event routed to analysis or manual review.

    ``analyses`` is any DataFrame with one ``analysis`` string per ``event_id``. An event routed to
    analysis is reported as failed if that string is missing or empty.
    """
    routed = route_anomalies(events, routes).filter(
        F.col("route").isin(ANALYZE, MANUAL_REVIEW)
    )
    if analyses is None:
        routed = routed.withColumn("analysis", F.lit(None).cast("string"))
    else:
        routed = routed.join(
            analyses.select("event_id", "analysis"), "event_id", "left"
        )
    alert = (
        F.when(F.col("route") == MANUAL_REVIEW, alerts.MANUAL_REVIEW.render())
        .when(has_text(F.col("analysis")), alerts.ENRICHED.render())
        .otherwise(alerts.ANALYSIS_FAILED.render())
    )
    return routed.withColumn("alert", alert).select(*events.columns, "route", "alert.*")


def plan_public_access_blocks(events: DataFrame) -> DataFrame:
    """Plan one public access block per reported bucket, with its event count and first and last event times."""
    bucket_events = filter_by_route(events, REMEDIATE_BUCKET).filter(
        has_text(F.col("resource_id"))
    )
    return bucket_events.groupBy(
        bucket_name(F.col("resource_id")).alias("bucket_name")
    ).agg(
        *(F.lit(True).alias(name) for name in PUBLIC_ACCESS_FLAGS),
        F.count_distinct("event_id").alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
