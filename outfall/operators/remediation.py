"""Remediation planning for reported issues. Actions are only planned; live resources are never modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.identifiers import bucket_name, resource_name
from outfall.functions.text import fill_template, has_text
from outfall.operators.security_groups import open_rules

REMEDIATE_BUCKET = "remediate_s3_public_access"
REMEDIATE_SECURITY_GROUP = "remediate_security_group"

# The settings that together block all public access to a bucket.
PUBLIC_ACCESS_FLAGS = (
    "block_public_acls",
    "ignore_public_acls",
    "block_public_policy",
    "restrict_public_buckets",
)

# Subject templates for remediation alerts.
_STATUS_SUBJECT = "Egress Remediation Status: {STATUS} for {action} on {resource_id}"
_FAILURE_SUBJECT = "CRITICAL: Egress Remediation Failed for {action} on {resource_id}"


def build_remediation_plan(requests_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Evaluate each request's ``action`` against its ``resource_id``, preserving all input columns.

    Adds ``status`` (planned, no_action, failed, skipped or bad_request), the ``target`` bucket or security group,
    the ``revocations`` for a matched group and their count ``open_rules``, and the alert ``subject`` and
    ``message``. The subject is null for bad requests.
    """
    action = F.col("action")
    resource_id = F.col("resource_id")
    status = F.col("status")
    is_complete = has_text(action) & has_text(resource_id)
    target = F.when(action == REMEDIATE_BUCKET, bucket_name(resource_id)).when(
        action == REMEDIATE_SECURITY_GROUP, resource_name(resource_id)
    )
    group_rules_df = groups_df.select(
        F.col("group_id").alias("_group"), open_rules().alias("revocations")
    )
    with_target_df = requests_df.withColumn("target", F.when(is_complete, target))
    is_group_request = is_complete & (action == REMEDIATE_SECURITY_GROUP)
    plan_df = (
        with_target_df.filter(is_group_request)
        .join(group_rules_df, F.col("target") == F.col("_group"), "left")
        .unionByName(with_target_df.filter(~is_group_request), allowMissingColumns=True)
        .withColumn("open_rules", F.array_size("revocations"))
        .withColumn(
            "status",
            F.when(~is_complete, "bad_request")
            .when(action == REMEDIATE_BUCKET, "planned")
            .when(action != REMEDIATE_SECURITY_GROUP, "skipped")
            .when(F.col("_group").isNull(), "failed")
            .when(F.col("open_rules") > 0, "planned")
            .otherwise("no_action"),
        )
    )

    template_values = {
        name: F.col(name) for name in ("action", "resource_id", "target", "open_rules")
    }

    def render(template: str) -> Column:
        return fill_template(template, {**template_values, "STATUS": F.upper(status)})

    subject = F.when(status == "failed", render(_FAILURE_SUBJECT)).when(
        is_complete, render(_STATUS_SUBJECT)
    )
    message = (
        F.when(status == "bad_request", "The request names no action or no resource.")
        .when(
            status == "skipped",
            render(
                "There is no fix called '{action}', so {resource_id} is left alone."
            ),
        )
        .when(
            status == "failed",
            render("Security group {target} ({resource_id}) is not in the inventory."),
        )
        .when(
            status == "no_action",
            render(
                "Security group {target} ({resource_id}) is not open to the internet."
            ),
        )
        .when(
            action == REMEDIATE_SECURITY_GROUP,
            render(
                "Close {open_rules} open rule(s) of group {target} ({resource_id})."
            ),
        )
        .otherwise(
            render("Block all public access to bucket {target} ({resource_id}).")
        )
    )
    return plan_df.withColumns({"subject": subject, "message": message}).drop("_group")


def get_planned_actions(plan_df: DataFrame) -> DataFrame:
    """Filter to planned rows and add ``public_access_block``, the bucket equivalent of a group's ``revocations``."""
    flags = F.struct(*(F.lit(True).alias(name) for name in PUBLIC_ACCESS_FLAGS))
    planned_df = plan_df.filter("status = 'planned'")
    return planned_df.withColumn(
        "public_access_block", F.when(F.col("action") == REMEDIATE_BUCKET, flags)
    )


def get_target_groups(requests_df: DataFrame) -> DataFrame:
    """Return the ``group_id`` targeted by each security group remediation request."""
    group_requests_df = requests_df.filter(
        (F.col("action") == REMEDIATE_SECURITY_GROUP) & has_text(F.col("resource_id"))
    )
    return group_requests_df.select(
        resource_name(F.col("resource_id")).alias("group_id")
    )
