"""Tests for generating prompts and alerts from billing line items using caller-supplied routes."""

from datetime import date

import pytest

from outfall.functions.times import DateRange
from outfall.jobs import analysis, detection
from outfall.operators.forest import ForestSettings
from outfall.sources import stores
from outfall.sources.readers import table_path
from tests.builders import (
    api_call,
    config_change,
    create_data_folder,
    event,
    flow,
    line,
    values,
)

SOURCES = (
    "billing_line_items",
    "config_history",
    "audit_events",
    "flow_logs",
    "raw_log_files",
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    baseline_lines = [
        line(f"2025-01-0{day} 00:00:00", resource=f"r-{index}")
        for day in (6, 7)
        for index in range(30)
    ]
    return create_data_folder(
        tmp_path_factory.mktemp("spike"),
        billing_line_items=[
            *baseline_lines,
            line(cost="300", account="small"),
            line(cost="600", account="large"),
        ],
        config_history=[
            config_change(1, "2025-01-07 23:59:59"),
            config_change(2, "2025-01-08"),
        ],
        audit_events=[api_call(1, "2025-01-07 08:00")],
        flow_logs=[
            flow("2025-01-07 00:00", bytes=5),
            flow("2025-01-07 23:59:59", bytes=9),
            flow("2025-01-08"),
        ],
        workflow_events=[event(1, "2025-01-07 01:00")],
    )


def explain(spark, data_dir, target, **options):
    sources = (table_path(data_dir, name) for name in SOURCES)
    return detection.explain_spikes(
        spark,
        *sources,
        str(target),
        settings=ForestSettings(n_estimators=10),
        **options,
    )


def test_spike_produces_one_prompt_with_account_and_same_day_context(
    spark, folder, tmp_path
):
    explain(spark, folder, tmp_path)
    existing_files = {
        *tmp_path.glob("**/usage_date=2025-01-06/*.parquet"),
        *tmp_path.glob("model/**/*.parquet"),
    }
    (spike,) = explain(
        spark, folder, tmp_path, dates=DateRange(date(2025, 1, 7))
    ).collect()
    assert existing_files == {
        *tmp_path.glob("**/usage_date=2025-01-06/*.parquet"),
        *tmp_path.glob("model/**/*.parquet"),
    }
    assert (spike.account_id, spike.route) == ("large", "analyze")
    assert spike.prompt.split("\n")[5:] == [
        "--- AWS Config Recent Changes ---",
        "Timestamp: 2025-01-07 23:59:59, ChangeType: UPDATE, Status: OK",
        "",
        "--- AWS CloudTrail Recent Events ---",
        "EventTime: 2025-01-07 08:00:00, EventName: Modify, User: deploy",
        "",
        "--- AWS Cost Explorer Snapshot ---",
        "Date: 2025-01-07, Total Cost: 600.00 USD",
        "",
        "--- Raw Log Snippets ---",
        "Flow: 1736294399 eni-1 203.0.113.9 443 9",
        "Flow: 1736208000 eni-1 203.0.113.9 443 5",
        "",
    ]

    spikes_dir, prompts_dir, narratives_dir, outbox_dir = (
        str(tmp_path / name) for name in ("spikes", "prompts", "narratives", "outbox")
    )
    analysis.write_narratives(
        spark, prompts_dir, narratives_dir, lambda prompt: "A made-up answer."
    )
    alerts_df = analysis.alert_on_narratives(
        spark, spikes_dir, narratives_dir, outbox_dir, {"EgressCostSpike": "analyze"}
    )
    assert values(alerts_df, "subject") == [
        "Egress Anomaly Detected: EgressCostSpike on i-1"
    ]


def test_unrouted_anomaly_type_defaults_to_manual_review(spark, folder, tmp_path):
    assert values(explain(spark, folder, tmp_path, routes={}), "route", "prompt") == [
        ("manual_review", None)
    ]
    assert values(
        stores.OUTBOX.at(spark, str(tmp_path / "outbox")).read(), "route"
    ) == ["manual_review"]


def test_prompt_template_can_include_log_snippets(spark, folder, tmp_path):
    billing_path, history_path, audit_path, *log_paths = (
        table_path(folder, name) for name in SOURCES
    )
    args = (
        table_path(folder, "workflow_events"),
        history_path,
        audit_path,
        billing_path,
        str(tmp_path),
        "with_logs",
    )
    with pytest.raises(ValueError, match="needs flow logs"):
        analysis.build_prompts(spark, *args)
    (prompt,) = values(
        analysis.build_prompts(spark, *args, *log_paths).read(), "prompt"
    )
    assert prompt.endswith(
        "--- Raw Log Snippets ---\nFlow: 1736208000 eni-1 203.0.113.9 443 5\n"
    )
