"""Column expressions for parsing resource identifiers and generating deterministic ids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from outfall.functions.text import null_if_empty

# arn:partition:service:region:account:type/name or arn:partition:service:region:account:type:name
_ARN_PATTERN = r"\Aarn:[^:]*:([^:]*):([^:]*):([^:]*):(?:([^/:]*)[/:])?"
_ARN_PARTS = ("service", "region", "account_id", "resource_type")


def resource_name(resource_id: Column) -> Column:
    """Extract the name used in API calls and flow records: the part after the last ``/``, or the whole id if none."""
    return F.substring_index(resource_id, "/", -1)


def bucket_name(resource_id: Column) -> Column:
    """Extract the bucket name: the part after the last ``:::``, or the whole id if none."""
    return F.substring_index(resource_id, ":::", -1)


def parse_arn(resource_id: Column) -> dict[str, Column]:
    """Parse an ARN into service, region, account and resource type. Empty fields and non-ARN ids yield null."""
    return {
        name: null_if_empty(F.regexp_extract(resource_id, _ARN_PATTERN, group))
        for group, name in enumerate(_ARN_PARTS, start=1)
    }


def row_hash(seed: int, columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the columns. Null flags are hashed too, because Spark's ``xxhash64`` skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def stable_id(*parts: Column) -> Column:
    """Hash ``parts`` into a string id that is stable across reruns and distinguishes nulls from empty strings."""
    return F.sha2(F.to_json(F.array(*(part.cast("string") for part in parts))), 256)
