"""Validate planned resources against security rules before deployment.

A planned change is checked if it creates or updates a resource whose name contains the policy's scope
string. An attribute that is missing, null or of the wrong type never satisfies a condition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.documents import (
    boolean_at,
    get_json_array,
    number_at,
    get_json_as_array,
    text_at,
    get_json_value,
    with_document,
)
from outfall.operators.remediation import PUBLIC_ACCESS_FLAGS

BUCKET = "aws_s3_bucket"
ROLE = "aws_iam_role"
ROLE_POLICY = "aws_iam_role_policy"
FUNCTION = "aws_lambda_function"
ENDPOINT = "aws_sagemaker_endpoint_configuration"
DISTRIBUTION = "aws_cloudfront_distribution"
ETL_JOB = "aws_glue_job"
TOPIC = "aws_sns_topic"


@dataclass(frozen=True)
class Policy:
    """The audit scope, plus the limits and allowed values that the rules enforce."""

    scope: str = "netspend"
    runtimes: tuple[str, ...] = ("python3.9",)
    max_memory_mb: float = 1024
    max_timeout_seconds: float = 600
    instance_types: tuple[str, ...] = ("ml.t2.medium", "ml.t2.large", "ml.m5.large")
    worker_types: tuple[str, ...] = ("Standard", "G.1X", "G.2X")
    viewer_protocols: tuple[str, ...] = ("https-only", "redirect-to-https")
    wildcard_roles: tuple[str, ...] = (
        "service-role/AWSGlueServiceRole",
        "service-role/AmazonSageMakerFullAccess",
    )


def _is_set(document: Column, path: str) -> Column:
    return text_at(document, path) != ""


def _has_no_matching_statement(**fields: str) -> Column:
    """Return whether the resource's policy document can be parsed and has no statement matching all ``fields``."""

    def matches(statement: Column) -> Column:
        conditions = [
            text_at(statement, "$." + name.replace("_", ".")).eqNullSafe(value)
            for name, value in fields.items()
        ]
        return F.least(*conditions)

    return ~F.exists("statements", matches)


def _bucket_rules(after: Column, policy: Policy) -> dict[str, Column]:
    # Companion rules fail by default and pass only if a matching companion resource satisfies them.
    return {
        "bucket_acl_private": text_at(after, "$.acl") == "private",
        **{
            companion.rule_name: F.lit(False) for companion in _COMPANION_RULES.values()
        },
    }


def _role_rules(after: Column, policy: Policy) -> dict[str, Column]:
    return {
        "role_no_any_principal": _has_no_matching_statement(
            Action="sts:AssumeRole", Principal_AWS="*"
        )
    }


def _role_policy_rules(after: Column, policy: Policy) -> dict[str, Column]:
    exempt_roles = F.lit(list(policy.wildcard_roles)).cast("array<string>")
    is_exempt = F.exists(
        exempt_roles, lambda role: text_at(after, "$.role_arn").contains(role)
    )
    is_parsed = F.col("statements").isNotNull()
    return {
        "policy_no_full_wildcard": _has_no_matching_statement(
            Effect="Allow", Action="*", Resource="*"
        ),
        "policy_no_wildcard_action": _has_no_matching_statement(
            Effect="Allow", Action="*"
        )
        | (is_parsed & is_exempt),
    }


def _function_rules(after: Column, policy: Policy) -> dict[str, Column]:
    return {
        "function_runtime": text_at(after, "$.runtime").isin(*policy.runtimes),
        "function_memory": number_at(after, "$.memory_size") <= policy.max_memory_mb,
        "function_timeout": number_at(after, "$.timeout") <= policy.max_timeout_seconds,
        "function_code_location": _is_set(after, "$.s3_bucket")
        & _is_set(after, "$.s3_key"),
        "function_dead_letter": _is_set(after, "$.dead_letter_config[0].target_arn"),
    }


def _endpoint_rules(after: Column, policy: Policy) -> dict[str, Column]:
    variants = get_json_array(after, "$.production_variants")
    return {
        "endpoint_instance_type": F.forall(
            variants,
            lambda variant: text_at(variant, "$.instance_type").isin(
                *policy.instance_types
            ),
        ),
        "endpoint_volume_key": F.forall(
            variants, lambda variant: _is_set(variant, "$.volume_kms_key_id")
        ),
    }


def _distribution_rules(after: Column, policy: Policy) -> dict[str, Column]:
    def uses_allowed_protocols(path: str) -> Column:
        return F.forall(
            get_json_array(after, path),
            lambda behaviour: text_at(behaviour, "$.viewer_protocol_policy").isin(
                *policy.viewer_protocols
            ),
        )

    ordered_behaviours = get_json_value(after, "$.ordered_cache_behavior")
    ordered_compliant = (
        ordered_behaviours.isNull()
        | F.is_variant_null(ordered_behaviours)
        | uses_allowed_protocols("$.ordered_cache_behavior")
    )
    return {
        "cdn_https_only": uses_allowed_protocols("$.default_cache_behavior")
        & ordered_compliant
    }


def _job_rules(after: Column, policy: Policy) -> dict[str, Column]:
    return {
        "job_worker_type": text_at(after, "$.worker_type").isin(*policy.worker_types),
        "job_security_configuration": _is_set(after, "$.security_configuration"),
    }


def _topic_rules(after: Column, policy: Policy) -> dict[str, Column]:
    return {"topic_encrypted": _is_set(after, "$.kms_master_key_id")}


@dataclass(frozen=True)
class _ResourceCheck:
    """A resource type's rules and the name attribute that must contain the policy's scope string."""

    name_attribute: str
    rules: Callable[[Column, Policy], Mapping[str, Column]]


@dataclass(frozen=True)
class _CompanionRule:
    """A bucket rule that passes when a separate resource references the bucket and meets ``condition``."""

    rule_name: str
    condition: Callable[[Column], Column]


_RESOURCE_CHECKS = {
    BUCKET: _ResourceCheck("bucket", _bucket_rules),
    ROLE: _ResourceCheck("name", _role_rules),
    ROLE_POLICY: _ResourceCheck("name", _role_policy_rules),
    FUNCTION: _ResourceCheck("function_name", _function_rules),
    ENDPOINT: _ResourceCheck("name_prefix", _endpoint_rules),
    DISTRIBUTION: _ResourceCheck("comment", _distribution_rules),
    ETL_JOB: _ResourceCheck("name", _job_rules),
    TOPIC: _ResourceCheck("name", _topic_rules),
}

_COMPANION_RULES = {
    "aws_s3_bucket_server_side_encryption_configuration": _CompanionRule(
        "bucket_encrypted", lambda after: F.lit(True)
    ),
    "aws_s3_bucket_versioning": _CompanionRule(
        "bucket_versioned",
        lambda after: text_at(after, "$.versioning_configuration[0].status")
        == "Enabled",
    ),
    "aws_s3_bucket_public_access_block": _CompanionRule(
        "bucket_public_access_blocked",
        lambda after: F.least(
            *(
                boolean_at(after, f"$.{flag}").eqNullSafe(True)
                for flag in PUBLIC_ACCESS_FLAGS
            )
        ),
    ),
}


def _case_by_resource_type(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("type") == name, value) for name, value in values.items())
    )


def _evaluate_resource_rules(
    after: Column, check: _ResourceCheck, policy: Policy
) -> Column:
    """Return an array of rule results for a change, ignoring companions, or null if the change is not checked."""
    is_create_or_update = F.arrays_overlap("actions", F.lit(["create", "update"]))
    in_scope = text_at(after, f"$.{check.name_attribute}").contains(policy.scope)
    rule_results = [
        F.struct(
            F.lit(rule_name).alias("rule_name"), passed.eqNullSafe(True).alias("passed")
        )
        for rule_name, passed in check.rules(after, policy).items()
    ]
    return F.when(is_create_or_update & in_scope, F.array(*rule_results))


def audit_resources(
    changes: DataFrame,
    policy: Policy = Policy(),
    types: Sequence[str] = tuple(_RESOURCE_CHECKS),
) -> DataFrame:
    """Audit resources of ``types``, returning one result per plan, resource and rule, with its ``account_id``.

    Companion resources are keyed by the address of the bucket they reference. A single aggregation then merges
    them with the bucket and deduplicates changes, so each document is read and parsed once for all rules.
    """
    after = F.col("attributes")
    resource_type = F.col("type")
    companions = _COMPANION_RULES if BUCKET in types else {}
    document = _case_by_resource_type(
        {
            ROLE: text_at(after, "$.assume_role_policy"),
            ROLE_POLICY: text_at(after, "$.policy"),
        }
    )
    findings = (
        changes.filter(resource_type.isin(*types, *companions))
        .transform(with_document, "attributes", F.col("after"))
        .transform(with_document, "document", document)
        .withColumn("statements", get_json_as_array(F.col("document"), "$.Statement"))
        .select(
            "plan_id",
            F.when(resource_type.isin(*types), F.col("address"))
            .otherwise(text_at(after, "$.bucket"))
            .alias("address"),
            F.when(resource_type.isin(*types), F.col("account_id")).alias("account_id"),
            _case_by_resource_type(
                {
                    name: _evaluate_resource_rules(
                        after, _RESOURCE_CHECKS[name], policy
                    )
                    for name in types
                }
            ).alias("outcomes"),
            *(
                ((resource_type == name) & companion.condition(after)).alias(
                    companion.rule_name
                )
                for name, companion in companions.items()
            ),
        )
    )
    companion_rule_names = [companion.rule_name for companion in companions.values()]
    resources = findings.groupBy("plan_id", "address").agg(
        *(
            F.first(name, ignorenulls=True).alias(name)
            for name in ("account_id", "outcomes")
        ),
        *(F.bool_or(name).alias(name) for name in companion_rule_names),
    )
    companion_results = (
        F.when(F.col("rule_name") == name, F.col(name)) for name in companion_rule_names
    )
    return resources.select("*", F.inline("outcomes")).select(
        "plan_id",
        "address",
        "rule_name",
        F.coalesce(*companion_results, "passed").alias("passed"),
        "account_id",
    )


def find_missing_companions(changes: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return the companion resource types that are missing or misconfigured in each checked bucket's plan."""
    companion_type = F.coalesce(
        *(
            F.when(F.col("rule_name") == companion.rule_name, name)
            for name, companion in _COMPANION_RULES.items()
        )
    )
    violations = audit_resources(changes, policy, [BUCKET]).filter(
        ~F.col("passed") & companion_type.isNotNull()
    )
    return violations.select(
        "plan_id", "address", companion_type.alias("companion_type")
    )


def evaluate_plans(changes: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Aggregate rule results into a pass/fail summary per plan. A plan with no in-scope resources passes."""
    is_violation = ~F.col("passed")
    return (
        rule_results.unionByName(changes.select("plan_id"), allowMissingColumns=True)
        .groupBy("plan_id")
        .agg(
            F.count_distinct("address").alias("resources_checked"),
            F.count("rule_name").alias("check_count"),
            F.count_if(is_violation).alias("violation_count"),
            F.array_join(
                F.sort_array(F.collect_set(F.when(is_violation, F.col("rule_name")))),
                ",",
            ).alias("failed_rules"),
        )
        .withColumn("passed", F.col("violation_count") == 0)
    )


def compute_pass_rates(rule_results: DataFrame) -> DataFrame:
    """Compute the pass rate and number of failing plans per account and rule."""
    return rule_results.groupBy("account_id", "rule_name").agg(
        F.count("*").alias("check_count"),
        F.count_if("passed").alias("pass_count"),
        (F.count_if("passed") / F.count("*")).alias("pass_rate"),
        F.count_distinct(F.when(~F.col("passed"), F.col("plan_id"))).alias(
            "failing_plans"
        ),
    )
