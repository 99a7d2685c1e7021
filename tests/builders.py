"""Builders for small test input tables. Rows have defaults, so tests specify only the columns they override."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from outfall.sources.schemas import PERMISSION, TABLES


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_seconds(text: str) -> int:
    """Convert an ISO timestamp in UTC to epoch seconds."""
    return int(at(text).timestamp())


_STRING_LIST_TYPE = pa.list_(pa.string())
_PERMISSION_TYPE = pa.struct(
    {
        "protocol": pa.string(),
        "from_port": pa.int32(),
        "to_port": pa.int32(),
        "cidrs": _STRING_LIST_TYPE,
        "source_groups": _STRING_LIST_TYPE,
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": _STRING_LIST_TYPE,
    f"array<{PERMISSION}>": pa.list_(_PERMISSION_TYPE),
}


def line(
    start="2025-01-07 13:00:00",
    cost="1",
    *,
    amount="1000",
    usage_type="DataTransfer-Out-Bytes",
    service="Elastic Compute Cloud",
    region="us-east-1",
    resource="i-1",
    account="000000000001",
    application="shop",
    delivered="2025-01-08 06:00",
) -> dict:
    """Build a billing line item with equal blended and unblended costs."""
    return {
        "line_item_usage_account_id": account,
        "line_item_usage_start_date": start,
        "line_item_usage_type": usage_type,
        "line_item_unblended_cost": cost,
        "line_item_blended_cost": cost,
        "line_item_usage_amount": amount,
        "product_servicecode": service,
        "product_region": region,
        "line_item_resource_id": resource,
        "resource_tags_user_application": application,
        "delivered_at": at(delivered),
    }


def flow(start="2025-02-01 10:00:00", *, delay=300, duration=60, **columns) -> dict:
    """Build an egress flow record delivered ``delay`` seconds after its start."""
    start_epoch = epoch_seconds(start) if isinstance(start, str) else start
    return {
        "interface_id": "eni-1",
        "srcaddr": "10.0.0.1",
        "dstaddr": "203.0.113.9",
        "dstport": 443,
        "protocol": 6,
        "bytes": 100,
        "packets": 1,
        "start_epoch": start_epoch,
        "end_epoch": start_epoch + duration,
        "action": "ACCEPT",
        "log_status": "OK",
        "vpc_id": "vpc-1",
        "instance_id": "i-1",
        "delivered_at": datetime.fromtimestamp(start_epoch + delay, UTC),
    } | columns


def event(event_id, time="2025-01-07 12:00", **columns) -> dict:
    """Build an anomaly event that is routed to analysis."""
    return {
        "event_id": event_id,
        "account_id": "000000000001",
        "anomaly_type": "High_Data_Transfer_EC2",
        "resource_id": "i-1",
        "cost_impact": 12.5,
        "event_time": time and at(time),
        "details": "{}",
    } | columns


def config_change(change_id, time, resource_id="i-1", **columns) -> dict:
    """Build a configuration change record."""
    return {
        "change_id": change_id,
        "resource_id": resource_id,
        "capture_time": at(time),
        "change_type": "UPDATE",
        "status": "OK",
    } | columns


def api_call(audit_id, time, resource_name="i-1", **columns) -> dict:
    """Build an API call audit record."""
    return {
        "audit_id": audit_id,
        "resource_name": resource_name,
        "event_time": at(time),
        "event_name": "Modify",
        "username": "deploy",
    } | columns


def request(request_id, action, resource_id, details=None) -> dict:
    """Build a remediation request."""
    return {
        "request_id": request_id,
        "requested_at": at("2025-01-07"),
        "action": action,
        "resource_id": resource_id,
        "details": details,
    }


def permission(*cidrs, groups=None, port=443) -> dict:
    """Build an ingress rule."""
    return {
        "protocol": "tcp",
        "from_port": port,
        "to_port": port,
        "cidrs": list(cidrs),
        "source_groups": groups,
    }


def group(group_id, *permissions) -> dict:
    """Build a security group."""
    return {"group_id": group_id, "vpc_id": "vpc-1", "permissions": list(permissions)}


def log_file(object_key, body) -> dict:
    """Build a landing zone file record."""
    return {"object_key": object_key, "delivered_at": at("2025-02-01"), "body": body}


def arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the declared schema of the given raw table."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLES[table_name].columns.items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Build a DataFrame with the declared schema of the given raw table."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_parquet_file(path: Path, table_name: str, rows) -> str:
    """Write rows of the given raw table to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path)
    return str(path)


def create_data_folder(folder: Path, **tables) -> str:
    """Create a data directory with the given tables. All other tables are written empty."""
    for table_name in TABLES:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if one column is given. Nulls sort first and timestamps are UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the Parquet files visible to readers of a stored table, relative to its directory."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    return {path for path in paths if not path.parts[0].startswith(("_", "."))}
