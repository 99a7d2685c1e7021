"""Queries that audit deployment plans against the security policy."""

from pyspark.sql import DataFrame, SparkSession

from outfall.jobs.audit import run_policy_gate
from outfall.operators import policy
from outfall.sources.readers import load_table, table_path
from outfall.workspace import new_temp_path


def _load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "resource_changes")


def _compute_verdicts(spark: SparkSession, data_dir: str, *types: str) -> DataFrame:
    return policy.audit_resources(_load_changes(spark, data_dir), types=types).drop(
        "account_id"
    )


def audit_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each planned bucket is private, encrypted, versioned and blocked from public access."""
    return _compute_verdicts(spark, data_dir, policy.BUCKET)


def audit_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each planned IAM role and role policy for wildcard principals, actions and resources."""
    return _compute_verdicts(spark, data_dir, policy.ROLE, policy.ROLE_POLICY)


def audit_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each planned Lambda function's runtime, memory, timeout, code location and dead-letter target."""
    return _compute_verdicts(spark, data_dir, policy.FUNCTION)


def audit_endpoints_and_cdn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every planned model endpoint variant and CDN cache behaviour against the policy."""
    return _compute_verdicts(spark, data_dir, policy.ENDPOINT, policy.DISTRIBUTION)


def audit_jobs_and_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check planned ETL jobs for an approved worker type and a security configuration, and topics for encryption."""
    return _compute_verdicts(spark, data_dir, policy.ETL_JOB, policy.TOPIC)


def missing_bucket_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bucket encryption, versioning and public access block resources missing from each plan."""
    return policy.find_missing_companions(_load_changes(spark, data_dir))


def policy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each deployment plan passes all 18 rules and list any failed rules."""
    return run_policy_gate(
        spark,
        table_path(data_dir, "resource_changes"),
        new_temp_path(spark, "verdicts"),
    )


def policy_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate per account and rule."""
    return policy.compute_pass_rates(
        policy.audit_resources(_load_changes(spark, data_dir))
    )
