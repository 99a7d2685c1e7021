"""Command-line interface: one subcommand per job, with options generated from the job function's signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from outfall.jobs import (
    aggregation,
    analysis,
    audit,
    backfill,
    detection,
    ingestion,
    reporting,
    response,
    training,
)
from outfall.operators.narratives import Model
from outfall.plans.catalog import discover_queries, run_query
from outfall.session import build_session
from outfall.sources.readers import NoInputError
from outfall.streaming import deduplication, incremental, monitors, windows
from outfall.streaming import response as live_response

COMMANDS: dict[str, Callable] = {
    "ingest-flow-text": ingestion.ingest_flow_text,
    "ingest-access-logs": ingestion.ingest_access_logs,
    "ingest-billing-csv": ingestion.ingest_billing_csv,
    "catalog-logs": ingestion.catalog_logs,
    "validate-billing": aggregation.validate_billing,
    "daily-costs": aggregation.build_daily_costs,
    "restate-costs": aggregation.apply_restatements,
    "hourly-flows": aggregation.build_hourly_flows,
    "backfill-history": backfill.backfill_history,
    "compact": aggregation.compact_table,
    "bucket-egress": reporting.report_bucket_egress,
    "cache-misses": reporting.report_cache_misses,
    "cost-alarm": reporting.judge_cost_alarm,
    "report": reporting.build_report,
    "sql": reporting.ask,
    "features": training.build_features,
    "extend-features": training.extend_features,
    "train": training.train_model,
    "score": detection.score_features,
    "score-records": detection.score_record_files,
    "detect": detection.detect_latest_batch,
    "billing-to-alerts": detection.run_detection_chain,
    "explain-spikes": detection.explain_spikes,
    "triage": response.run_triage,
    "prompts": analysis.build_prompts,
    "narratives": analysis.write_narratives,
    "narrative-alerts": analysis.alert_on_narratives,
    "remediate": response.plan_remediation,
    "copy-groups": response.copy_security_groups,
    "preview-revocations": response.preview_revocations,
    "policy-gate": audit.run_policy_gate,
    "stream-flow-text": incremental.start_flow_text_ingest,
    "stream-daily-costs": incremental.start_daily_costs,
    "stream-restatements": incremental.start_restatements,
    "stream-hourly-flows": incremental.start_hourly_flows,
    "stream-windows": windows.start_hourly_windows,
    "backfill-windows": windows.backfill_late_flows,
    "stream-dedup": deduplication.start_flow_deduplication,
    "dedup-report": deduplication.redelivery_report,
    "stream-cost-alarm": monitors.start_cost_alarm,
    "stream-scores": monitors.start_anomaly_scoring,
    "stream-destinations": monitors.start_destination_watch,
    "stream-alerts": live_response.start_alert_outbox,
    "stream-call-context": live_response.start_call_context,
    "query": run_query,
}

# Option parsers by parameter type. Language models are given as package.module:function, and dicts as JSON.
_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Model: pkgutil.resolve_name,
    dict[str, str]: json.loads,
    dict[str, float]: json.loads,
}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_cli_parameters(function):
        param_type = parameter.annotation
        flag = "--" + parameter.name.replace("_", "-")
        if isinstance(param_type, UnionType):
            param_type = typing.get_args(param_type)[0]
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }

        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(param_type) is tuple:
            parser.add_argument(flag, nargs="+", **option_kwargs)
        else:
            parser.add_argument(
                flag, type=_PARSERS.get(param_type, param_type), **option_kwargs
            )


def _build_kwargs(function: Callable, options: argparse.Namespace) -> dict:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _get_cli_parameters(function)
    }


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}: {query.__doc__}" for name, query in discover_queries().items()
    )


def build_parser(
    commands: Mapping[str, Callable], program: str, purpose: str
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(program, description=purpose)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in commands.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            epilog=_format_query_list() if function is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, function)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="a new Parquet folder for the result, instead of showing its start",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable] = COMMANDS,
    program: str = "outfall",
    purpose: str = "Find, explain and respond to cloud egress spending.",
) -> int:
    """Run a subcommand. The exit code is 1 if a plan fails the policy gate, and 2 for invalid or missing input."""
    parser = build_parser(commands, program, purpose)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    function = commands[options.command]
    try:
        kwargs = _build_kwargs(function, options)
        result = function(build_session(f"{program} {options.command}"), **kwargs)
    except (ValueError, NoInputError, FileExistsError) as error:
        parser.exit(2, f"{program} {options.command}: error: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=80)
    return int(
        function is audit.run_policy_gate and not result.filter("NOT passed").isEmpty()
    )
