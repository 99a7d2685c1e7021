"""Filter, deduplicate and aggregate raw flow records into hourly egress traffic."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.addresses import (
    PRIVATE_RANGES,
    address_class,
    is_private,
    is_public,
)
from outfall.functions.identifiers import row_hash
from outfall.functions.times import SECONDS_PER_HOUR, epoch_date, epoch_hour
from outfall.operators.joins import top_n_per_group

FLOW_KEYS = (
    "flow_date",
    "flow_hour",
    "source_ip",
    "destination_ip",
    "destination_port",
    "protocol",
    "vpc_id",
    "instance_id",
    "network_interface_id",
)
BYTES_COLUMN = "total_egress_bytes"
PACKETS_COLUMN = "total_egress_packets"
FLOW_COUNT_COLUMN = "flow_count"
MEASURE_COLUMNS = (BYTES_COLUMN, PACKETS_COLUMN, FLOW_COUNT_COLUMN)
HOURLY_FLOW_COLUMNS = (*FLOW_KEYS, *MEASURE_COLUMNS)
DIGEST_COLUMNS = ("digest_high", "digest_low")

# Number of hash buckets used to split one hour's records across partitions.
_BUCKETS_PER_HOUR = 1 << 20


def is_accepted() -> Column:
    """Return whether a record has action ACCEPT and a positive byte count."""
    return (F.col("action") == "ACCEPT") & (F.col("bytes") > 0)


def is_egress(internal_ranges: Sequence[str] = PRIVATE_RANGES) -> Column:
    """Return whether a record is accepted and has a valid IPv4 destination outside ``internal_ranges``."""
    return is_accepted() & is_public(F.col("dstaddr"), internal_ranges)


def accepted_flows(records: DataFrame) -> DataFrame:
    """Filter to records that satisfy :func:`is_accepted`."""
    return records.filter(is_accepted())


def egress_flows(
    records: DataFrame,
    internal_ranges: Sequence[str] = PRIVATE_RANGES,
    internal_source: bool = False,
) -> DataFrame:
    """Filter to records that satisfy :func:`is_egress`, optionally requiring an internal source address."""
    egress = records.filter(is_egress(internal_ranges))
    return (
        egress.filter(is_private(F.col("srcaddr"), internal_ranges))
        if internal_source
        else egress
    )


def egress_traffic(
    records: DataFrame, internal_ranges: Sequence[str] = PRIVATE_RANGES
) -> DataFrame:
    """Map egress records to the hourly flow schema without aggregating. Extra columns are preserved.

    Reports that only sum traffic can use these rows in place of hourly aggregates to avoid a shuffle.
    """
    start = F.col("start_epoch")
    return (
        egress_flows(records, internal_ranges)
        .withColumns(
            {
                "flow_date": epoch_date(start),
                "flow_hour": epoch_hour(start),
                FLOW_COUNT_COLUMN: F.lit(1).cast("long"),
            }
        )
        .withColumnsRenamed(
            {
                "srcaddr": "source_ip",
                "dstaddr": "destination_ip",
                "dstport": "destination_port",
                "interface_id": "network_interface_id",
                "bytes": BYTES_COLUMN,
                "packets": PACKETS_COLUMN,
            }
        )
    )


def sums(*columns: str) -> list[Column]:
    """Build a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_traffic(traffic: DataFrame, keys: Sequence[str] = FLOW_KEYS) -> DataFrame:
    """Sum bytes, packets and flow counts by ``keys``."""
    return traffic.groupBy(*keys).agg(*sums(*MEASURE_COLUMNS))


def hourly_egress_flows(
    records: DataFrame, internal_ranges: Sequence[str] = PRIVATE_RANGES
) -> DataFrame:
    """Aggregate egress traffic by start hour, endpoint pair and interface."""
    return sum_traffic(egress_traffic(records, internal_ranges))


def hourly_flows_by_source(
    typed_records: DataFrame, text_records: DataFrame
) -> DataFrame:
    """Compute :func:`hourly_egress_flows` over both sources, counting text records in ``text_flow_count``."""
    records = typed_records.withColumn("text_flow_count", F.lit(0)).unionByName(
        text_records.withColumn("text_flow_count", F.lit(1)), allowMissingColumns=True
    )
    return (
        egress_traffic(records)
        .groupBy(*FLOW_KEYS)
        .agg(*sums(*MEASURE_COLUMNS, "text_flow_count"))
    )


def _repartition_by_hour_and_digest(
    df: DataFrame, tasks: int, hour_sizes: Mapping[int, int]
) -> DataFrame:
    """Range-partition rows evenly by hour and digest, adding the partition ID as ``_task``."""
    hours = sorted(hour_sizes)
    cumulative_counts = list(accumulate(hour_sizes[hour] for hour in hours))

    def get_upper_bound(partition_id: int) -> float:
        target_count = cumulative_counts[-1] * (partition_id + 1) / tasks
        index = bisect_left(cumulative_counts, target_count)
        return hours[index] + SECONDS_PER_HOUR * (
            1 - (cumulative_counts[index] - target_count) / hour_sizes[hours[index]]
        )

    # Use the digest to distribute rows uniformly within each hour, even if their start times are skewed.
    start = F.col("start_epoch")
    hour = F.when(
        epoch_date(start).isNotNull(), start - F.pmod(start, SECONDS_PER_HOUR)
    ).otherwise(0)
    with_position = df.withColumn(
        "_position",
        hour
        + SECONDS_PER_HOUR
        * F.pmod(DIGEST_COLUMNS[0], _BUCKETS_PER_HOUR)
        / _BUCKETS_PER_HOUR,
    )
    bucketizer = Bucketizer(
        splits=[-inf, *map(get_upper_bound, range(tasks)), inf],
        inputCol="_position",
        outputCol="_task",
    )
    bucketed = bucketizer.transform(with_position).withColumn(
        "_task", F.col("_task").cast("int")
    )
    return bucketed.drop("_position").repartitionById(tasks, "_task")


def deduplicate_deliveries(
    records: DataFrame,
    existing_records: DataFrame | None = None,
    tasks: int | None = None,
    hour_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Deduplicate records that differ only in ``delivered_at``, keeping the earliest delivery.

    Records are identified by a 128-bit digest, which stays in the output so later runs can detect duplicates
    without rereading full records. The collision probability is about 1e-15 for a trillion records.
    Records already in ``existing_records`` (previous output) are dropped; only its start times and digests are read.

    Records are shuffled once into ``tasks`` similarly sized range partitions and remain sorted by start time.
    The digest lets even a single hot second span partitions. Spark needs an extra scan to find the boundaries, unless
    ``hour_sizes`` gives the row counts across both inputs, keyed by hour start in epoch seconds (0 if there is none).
    """
    content_columns = [name for name in records.columns if name != "delivered_at"]
    hashed = records.withColumns(
        {
            name: row_hash(seed, content_columns)
            for seed, name in enumerate(DIGEST_COLUMNS)
        }
    )
    df = hashed.withColumn("_is_new", F.lit(True))
    dedup_keys = ("start_epoch", *DIGEST_COLUMNS)
    if existing_records is not None:
        # Union the existing keys so they sort before their duplicates. A join would shuffle the full records again.
        df = df.unionByName(
            existing_records.select(*dedup_keys, F.lit(False).alias("_is_new")),
            allowMissingColumns=True,
        )
    if tasks and hour_sizes:
        partitioned = _repartition_by_hour_and_digest(df, tasks, hour_sizes)
        dedup_keys = (*dedup_keys, "_task")
    else:
        partitioned = (
            df.repartitionByRange(tasks, *dedup_keys)
            if tasks
            else df.repartitionByRange(*dedup_keys)
        )
    earliest = top_n_per_group(partitioned, dedup_keys, ["_is_new", "delivered_at"], 1)
    return earliest.filter("_is_new").drop("place", "_is_new", "_task")


def summarize_by_address_class(records: DataFrame) -> DataFrame:
    """Aggregate all records by date, acceptance and address classes to show what the egress filter keeps and drops."""
    return records.groupBy(
        epoch_date(F.col("start_epoch")).alias("flow_date"),
        is_accepted().eqNullSafe(True).alias("accepted"),
        address_class(F.col("srcaddr")).alias("source_class"),
        address_class(F.col("dstaddr")).alias("destination_class"),
    ).agg(F.count("*").alias("record_count"), F.sum("bytes").alias("total_bytes"))
