"""Render alert and prompt templates, and build outbox rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.amounts import two_decimals
from outfall.functions.identifiers import stable_id
from outfall.functions.text import fill_template


def render_event_template(template: str) -> Column:
    """Render a template from an event's columns. Only the columns that the template references must exist."""
    return fill_template(
        template,
        {
            "anomaly_type": F.col("anomaly_type"),
            "resource_id": F.col("resource_id"),
            "cost_impact": two_decimals(F.col("cost_impact")),
            "anomaly_details": _details_or_empty(),
            "context_data": F.col("context_text"),
            "log_snippets": F.col("snippet_text"),
        },
    )


def append_details(message: Column) -> Column:
    """Append the row's ``details`` to a message."""
    return F.concat(message, F.lit("\nDetails: "), _details_or_empty())


def _details_or_empty() -> Column:
    return F.coalesce("details", F.lit("{}"))


class AlertTemplate(NamedTuple):
    """A template for one kind of alert. ``{analysis}`` in the message is a placeholder for the root-cause analysis."""

    kind: str
    subject: str
    message: str

    def render(self) -> Column:
        """Render an event's alert as a struct of ``kind``, ``subject`` and ``message``."""
        prefix, has_analysis, suffix = self.message.partition("{analysis}")
        message = (
            F.concat(
                render_event_template(prefix), "analysis", render_event_template(suffix)
            )
            if has_analysis
            else render_event_template(prefix)
        )
        return F.struct(
            F.lit(self.kind).alias("kind"),
            render_event_template(self.subject).alias("subject"),
            message.alias("message"),
        )


# Anomaly alert templates.
MANUAL_REVIEW = AlertTemplate(
    "manual_review",
    "Egress Anomaly: Manual Review Required",
    "Anomaly Type: {anomaly_type}, Resource ID: {resource_id}, Cost Impact: {cost_impact}. "
    "Full details: {anomaly_details}",
)
ANALYSIS_FAILED = AlertTemplate(
    "analysis_failed",
    "Egress Anomaly Analysis Failed",
    "Analysis failed for anomaly type: {anomaly_type}, Resource ID: {resource_id}. Full details: {anomaly_details}",
)
ENRICHED = AlertTemplate(
    "enriched",
    "Egress Anomaly Detected: {anomaly_type} on {resource_id}",
    "An egress cost anomaly has been detected.\n\n"
    "Anomaly Type: {anomaly_type}\nResource ID: {resource_id}\nCost Impact: ${cost_impact}\n\n"
    "--- AI-Powered Root Cause Analysis & Recommendations ---\n{analysis}\n\n"
    "--- Raw Anomaly Details ---\n{anomaly_details}",
)
QUEUED = AlertTemplate(
    "analysis_requested",
    ENRICHED.subject,
    "{resource_id} is queued for root-cause analysis. Cost impact: {cost_impact} USD.\nDetails: {anomaly_details}",
)


def with_origin(
    df: DataFrame, origin: str, id_column: str, time_column: str
) -> DataFrame:
    """Add lineage columns: the name of the producing step (``origin``) and the id and timestamp of its input.

    Together, ``origin`` and ``origin_id`` identify the same alert or action across runs.
    """
    return df.withColumns(
        {
            "origin": F.lit(origin),
            "origin_id": F.col(id_column).cast("string"),
            "raised_at": F.col(time_column),
        }
    )


def build_outbox_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``subject`` and add a deterministic ``alert_id`` derived from their origin."""
    alert_id = stable_id(F.col("origin"), F.col("origin_id"))
    return df.filter(F.col("subject").isNotNull()).withColumn("alert_id", alert_id)
