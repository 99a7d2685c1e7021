"""Test the outputs and idempotency of the triage, remediation, analysis and audit jobs."""

import uuid

import time

import pytest

from outfall.jobs import analysis, audit, response
from outfall.operators.policy import Policy
from outfall.operators.narratives import ModelCallLimits, generate_analyses
from outfall.sources import stores
from outfall.sources.readers import NoInputError, table_path
from outfall.sources.tables import StoredTable
from tests.builders import (
    list_data_files,
    create_data_folder,
    event,
    group,
    permission,
    request,
    values,
)

OPEN_CIDR = "0.0.0.0/0"
SECURITY_GROUPS = [
    group(
        "sg-1",
        permission("10.0.0.0/8"),
        permission(OPEN_CIDR, port=22),
        permission("10.1.0.0/16", OPEN_CIDR),
    ),
    group("sg-2"),
]
EVENTS = [
    *(event(1, resource_id="i-flaky") for _ in range(2)),
    event(2, None, resource_id="i-broken"),
    event(3, anomaly_type="S3_Public_Access", resource_id="arn:aws:s3:::logs"),
    event(4, anomaly_type="OverlyPermissive_SecurityGroup", resource_id=""),
    event(5, anomaly_type="EgressCostSpike"),
]
REQUESTS = [
    *(
        request(3, "remediate_security_group", "x/sg-1", '{"ticket":7}')
        for _ in range(2)
    ),
    request(4, "remediate_security_group", "sg-2"),
    request(5, "remediate_security_group", "sg-gone"),
    request(6, None, "sg-1"),
]


@pytest.fixture
def source(tmp_path):
    data_dir = create_data_folder(
        tmp_path / "raw",
        security_groups=SECURITY_GROUPS,
        workflow_events=EVENTS,
        remediation_requests=REQUESTS,
    )
    return lambda name: table_path(data_dir, name)


def test_triage_and_remediation_share_tables_and_are_idempotent(
    spark, tmp_path, source
):
    actions_path, queue_path, outbox_path = (
        str(tmp_path / name) for name in ("actions", "queue", "outbox")
    )
    for _ in range(2):
        response.run_triage(
            spark,
            source("workflow_events"),
            source("security_groups"),
            actions_path,
            queue_path,
            outbox_path,
        )
        response.plan_remediation(
            spark,
            source("remediation_requests"),
            source("security_groups"),
            actions_path,
            outbox_path,
        )
    planned_actions = values(
        spark.read.parquet(actions_path),
        "target",
        "public_access_block.block_public_acls",
        "revocations.rule_index",
    )
    assert planned_actions == [("logs", True, None), ("sg-1", None, [1, 2])]
    assert values(spark.read.parquet(queue_path), "event_id") == ["1", "2"]
    alerts = values(
        spark.read.parquet(outbox_path), "origin", "origin_id", "outcome", "message"
    )
    assert [alert[1:3] for alert in alerts] == [
        *[("3", "planned"), ("4", "no_action"), ("5", "failed")],
        *[
            ("1", "analysis_requested"),
            ("2", "analysis_requested"),
            ("3", "planned"),
            ("5", "notified"),
        ],
    ]
    assert alerts[0][3].endswith('Details: {"ticket":7}')


def test_preview_revocations_is_idempotent(spark, tmp_path, source):
    groups_copy = response.copy_security_groups(
        spark, source("security_groups"), str(tmp_path / "copy")
    )
    first_run_df = response.preview_revocations(
        spark, source("remediation_requests"), groups_copy.path
    )
    files_after_first_run = list_data_files(groups_copy.path)
    second_run_df = response.preview_revocations(
        spark, source("remediation_requests"), groups_copy.path
    )
    assert values(first_run_df, "rule_index", "effect") == [
        (0, "unchanged"),
        (1, "removed"),
        (2, "narrowed"),
    ]
    assert values(second_run_df, "effect") == ["unchanged"] * 2
    assert values(groups_copy.read(), "group_id", "permissions.cidrs") == [
        ("sg-1", [["10.0.0.0/8"], ["10.1.0.0/16"]]),
        ("sg-2", []),
    ]
    assert list_data_files(groups_copy.path) == files_after_first_run


def test_load_template_rejects_missing_or_empty_file(spark, tmp_path):
    (tmp_path / "empty.txt").write_text(" \n")
    with pytest.raises(NoInputError, match="does not exist"):
        analysis.load_template(spark, str(tmp_path / "missing.txt"))
    with pytest.raises(ValueError, match="is empty"):
        analysis.load_template(spark, str(tmp_path / "empty.txt"))
    assert all(
        "{context_data}" in analysis.load_template(spark, name)
        for name in analysis.BUILT_IN_TEMPLATES
    )


def test_writes_one_narrative_and_alert_per_event(spark, tmp_path, source):
    prompts_path, narratives_path, outbox_path = (
        str(tmp_path / name) for name in ("prompts", "narratives", "outbox")
    )
    (tmp_path / "template.txt").write_text("{resource_id}\n")
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    # Record each call as a marker file. Fail once for "i-flaky" and on every attempt for "i-broken".
    def fake_model(prompt):
        is_first_attempt = not any(calls_dir.glob(f"{prompt}.*"))
        (calls_dir / f"{prompt}.{uuid.uuid4().hex}").touch()
        if is_first_attempt or prompt == "i-broken":
            raise TimeoutError("no answer")
        return f"A backup loop on {prompt}."

    source_paths = [
        source(name)
        for name in (
            "workflow_events",
            "config_history",
            "audit_events",
            "billing_line_items",
        )
    ]
    for _ in range(2):
        analysis.build_prompts(
            spark, *source_paths, prompts_path, str(tmp_path / "template.txt")
        )
        narratives_table = analysis.write_narratives(
            spark,
            prompts_path,
            narratives_path,
            fake_model,
            ModelCallLimits(tasks=2, backoff_seconds=0),
        )
        analysis.alert_on_narratives(
            spark, source_paths[0], narratives_path, outbox_path
        )
    assert (
        sorted(path.stem for path in calls_dir.iterdir())
        == ["i-broken"] * 3 + ["i-flaky"] * 2
    )
    assert values(narratives_table.read(), "event_id", "analysis", "error") == [
        ("1", "A backup loop on i-flaky.", None),
        ("2", None, "TimeoutError: no answer"),
    ]
    enriched_alert, failed_alert = values(
        spark.read.parquet(outbox_path), "origin_id", "outcome", "message"
    )
    assert (enriched_alert[1], failed_alert[1]) == ("enriched", "analysis_failed")
    assert "A backup loop on i-flaky." in enriched_alert[2]


def test_policy_gate_writes_each_run_to_separate_version(spark, tmp_path, odd_dir):
    changes_path = table_path(odd_dir, "resource_changes")
    results_path = str(tmp_path / "verdicts")
    audit.run_policy_gate(spark, changes_path, results_path)
    outcomes = set(values(spark.read.parquet(results_path), "rule_name", "passed"))
    assert len({rule for rule, _ in outcomes}) == 18 and len(outcomes) == 36
    assert (
        values(
            audit.run_policy_gate(
                spark, changes_path, results_path, Policy(scope="elsewhere")
            ),
            "passed",
        )
        == [True] * 3
    )
    assert spark.read.parquet(f"{results_path}/version=2").isEmpty()
    assert (
        set(values(spark.read.parquet(results_path), "rule_name", "passed")) == outcomes
    )


def test_interrupted_narrative_run_reprocesses_only_last_batch(
    spark, tmp_path, monkeypatch
):
    prompts_path = str(tmp_path / "prompts")
    narratives_path = str(tmp_path / "narratives")
    call_log_path = tmp_path / "calls"
    stores.PROMPTS.at(spark, prompts_path).write(
        spark.range(30).selectExpr("id event_id", "NULL event_time", "id prompt")
    )
    original_write = StoredTable.write
    batch_sizes = []

    def fake_model(prompt):
        with call_log_path.open("a") as log:
            print(prompt, file=log)
        return "A made-up answer."

    def fail_on_third_write(table, df, mode):
        batch_sizes.append(df.count())
        if len(batch_sizes) == 3:
            raise InterruptedError
        original_write(table, df, mode)

    monkeypatch.setattr(StoredTable, "write", fail_on_third_write)
    with pytest.raises(InterruptedError):
        analysis.write_narratives(
            spark, prompts_path, narratives_path, fake_model, slice_prompts=10
        )
    assert (
        analysis.write_narratives(spark, prompts_path, narratives_path, fake_model)
        .read()
        .count()
        == 30
    )
    assert len(call_log_path.read_text().split()) == 30 + batch_sizes[2] < 50


def test_model_call_timeout_is_recorded_as_failure(spark):
    prompts_df = spark.range(1).selectExpr("id AS event_id", "'' AS prompt")
    analyses_df = generate_analyses(
        prompts_df,
        lambda prompt: time.sleep(20),
        ModelCallLimits(timeout_seconds=0.1, attempts=1),
    )
    assert values(analyses_df) == [(0, None, "TimeoutError: ")]
