"""Jobs that generate explanations for events routed to analysis."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.functions.times import SECONDS_PER_HOUR
from outfall.operators import alerts, context, narratives, text_logs, triage
from outfall.operators.context import deduplicate_events
from outfall.operators.narratives import ModelCallLimits, Model
from outfall.sources import files, stores
from outfall.sources.readers import (
    NoInputError,
    read_billing,
    read_flow_logs,
    read_input,
)
from outfall.sources.schemas import (
    ACCOUNT_COST_COLUMNS,
    ANY_EVENTS,
    AUDIT_EVENTS,
    CONFIG_HISTORY,
    LOG_FILES,
)
from outfall.sources.tables import StoredTable
from outfall.workspace import materialize

BUILT_IN_TEMPLATES = ("brief", "root_cause", "with_logs")


def load_template(spark: SparkSession, template: str) -> str:
    """Load a prompt template by built-in name or file path, stripping the trailing newline."""
    if template in BUILT_IN_TEMPLATES:
        text = (
            resources.files("outfall")
            .joinpath("templates", f"{template}.txt")
            .read_text("utf-8")
        )
    else:
        text = files.read_text(spark, template)
    if text is None:
        raise NoInputError(f"The prompt template {template} does not exist")
    if not text.strip():
        raise ValueError(f"The prompt template {template} is empty")
    return text.removesuffix("\n")


def _read_events_to_analyze(
    spark: SparkSession, events: str, routes: dict[str, str]
) -> DataFrame:
    return deduplicate_events(
        triage.filter_by_route(
            read_input(spark, events, ANY_EVENTS), triage.ANALYZE, routes
        )
    )


def with_log_snippets(
    events: DataFrame,
    flow_logs: str,
    log_files: str,
    seconds: int | None = SECONDS_PER_HOUR,
) -> DataFrame:
    """Enrich each event with ``snippet_text`` built from the flow logs and the log files table."""
    spark = events.sparkSession
    requests = text_logs.parse_bucket_requests(read_input(spark, log_files, LOG_FILES))
    snippets = context.log_snippets(
        events, read_flow_logs(spark, flow_logs), requests, seconds
    )
    return events.join(snippets.select("event_id", "snippet_text"), "event_id")


def build_prompts(
    spark: SparkSession,
    events: str,
    config_history: str,
    audit_events: str,
    billing: str,
    target: str,
    template: str = "root_cause",
    flow_logs: str | None = None,
    log_files: str | None = None,
    routes: dict[str, str] = triage.ROUTES,
) -> StoredTable:
    """Build and store a prompt for each new event to analyze, with related config changes, API calls and costs.

    ``events`` can point to raw events or the queue written by triage. Templates containing ``{log_snippets}`` also
    require ``flow_logs`` and ``log_files``.
    """
    template_text = load_template(spark, template)
    table = stores.PROMPTS.at(spark, target)
    pending = materialize(table.unseen(_read_events_to_analyze(spark, events, routes)))
    if "{log_snippets}" in template_text:
        if not (flow_logs and log_files):
            raise ValueError(
                f"The prompt template {template} needs flow logs and log files"
            )
        pending = materialize(with_log_snippets(pending, flow_logs, log_files))
    prompts = narratives.with_prompts(
        pending,
        read_input(spark, config_history, CONFIG_HISTORY),
        read_input(spark, audit_events, AUDIT_EVENTS),
        read_billing(spark, billing, require=ACCOUNT_COST_COLUMNS),
        template_text,
    )
    table.write(prompts, mode="append")
    return table


def write_narratives(
    spark: SparkSession,
    prompts: str,
    target: str,
    model: Model,
    limits: ModelCallLimits = ModelCallLimits(),
    slice_prompts: int = 10_000,
) -> StoredTable:
    """Call a language model for each stored prompt that has no narrative or recorded failure yet.

    Responses are written in batches of about ``slice_prompts``, so an interrupted run repeats only its last batch.
    Retried tasks repeat their model calls, but exactly one response is stored per event.
    """
    table = stores.NARRATIVES.at(spark, target)
    pending = materialize(table.unseen(stores.PROMPTS.at(spark, prompts).read()))
    num_batches = -(-pending.count() // slice_prompts)
    for batch_index in range(num_batches):
        batch = pending.filter(
            F.pmod(F.xxhash64("event_id"), num_batches) == batch_index
        )
        table.write(
            materialize(narratives.generate_analyses(batch, model, limits)),
            mode="append",
        )
    return table


def alert_on_narratives(
    spark: SparkSession,
    events: str,
    analyses: str,
    outbox: str,
    routes: dict[str, str] = triage.ROUTES,
) -> DataFrame:
    """Append an enriched alert or a failure alert to the outbox for each event whose analysis has finished."""
    analysis_results = stores.NARRATIVES.at(spark, analyses).read()
    analyzed_events = _read_events_to_analyze(spark, events, routes).join(
        analysis_results, "event_id", "left_semi"
    )
    messages = materialize(
        triage.build_alert_messages(analyzed_events, analysis_results, routes)
    )
    alerts_df = alerts.with_origin(
        messages, "analysis", "event_id", "event_time"
    ).withColumn("outcome", F.col("kind"))
    stores.OUTBOX.at(spark, outbox).append_new(alerts.build_outbox_rows(alerts_df))
    return messages
