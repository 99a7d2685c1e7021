"""Job that checks deployment plans against the security policy."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from outfall.operators.policy import Policy, audit_resources, evaluate_plans
from outfall.sources.readers import read_input
from outfall.sources.schemas import RESOURCE_CHANGES
from outfall.sources.versions import new_version


def run_policy_gate(
    spark: SparkSession, source: str, target: str, policy: Policy = Policy()
) -> DataFrame:
    """Write one audit result per plan, resource and rule, and return whether each plan passes.

    Each run writes a new version of the results, with the evaluated policy recorded as metadata.
    """
    changes = read_input(spark, source, RESOURCE_CHANGES)
    with new_version(spark, target, asdict(policy)) as version_dir:
        audit_resources(changes, policy).write.parquet(version_dir, "append")
    return evaluate_plans(changes, spark.read.parquet(version_dir))
