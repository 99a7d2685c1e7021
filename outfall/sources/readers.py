"""Batch readers. A source is either a catalog table name or a path to Parquet or CSV files."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from outfall.functions.times import DateRange, format_utc_timestamp
from outfall.sources import csv_reports, files
from outfall.sources.columns import (
    validate_file_columns,
    schema_with_sentinels,
    require_columns,
)
from outfall.sources.schemas import BILLING, FLOW_LOGS, TABLES, InputSchema, to_ddl
from outfall.sources.task_files import list_folder, open_file
from outfall.workspace import materialize


class NoInputError(FileNotFoundError):
    """Raised when an input folder is missing or contains no data files."""


def resolve_source_columns(
    df: DataFrame, schema: InputSchema, require: Sequence[str] = ()
) -> dict[str, str]:
    """Resolve the declared columns to their names and types in ``df``, in schema order.

    ``require`` lists optional columns to treat as required.
    """
    source_types = dict(df.dtypes)
    name_map = {name: name for name in schema.columns}
    name_map |= {
        name: alias
        for name, alias in schema.aliases.items()
        if name not in source_types and alias in source_types
    }
    require_columns(
        (name for name, source_col in name_map.items() if source_col in source_types),
        schema.needed(require),
        schema.name,
    )
    return {
        source_col: source_types.get(source_col, schema.columns[name])
        for name, source_col in name_map.items()
    }


def build_validation_schema(
    source_columns: Mapping[str, str], schema: InputSchema, require: Sequence[str] = ()
) -> StructType:
    """Build a read schema from :func:`resolve_source_columns` output, with sentinel defaults for required columns."""
    return schema_with_sentinels(
        source_columns,
        (
            name if name in source_columns else schema.aliases[name]
            for name in schema.needed(require)
        ),
    )


def conform_to_schema(
    df: DataFrame,
    schema: InputSchema,
    require: Sequence[str] = (),
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Select the declared columns, cast to their declared types, plus the ``keep`` columns. Drop all others."""
    source_columns = resolve_source_columns(df, schema, require)
    columns = []
    for (source_col, source_type), (name, target_type) in zip(
        source_columns.items(), schema.columns.items(), strict=True
    ):
        value = (
            F.col(source_col)
            if source_col in df.columns
            else F.lit(None).cast(target_type)
        )
        columns.append(_cast_column(value, source_type, target_type).alias(name))
    return df.select(*columns, *keep)


def _cast_column(column: Column, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return column
    if (source_type, target_type) == ("timestamp", "string"):
        return format_utc_timestamp(column)
    if (source_type, target_type) == ("timestamp_ntz", "string"):
        return F.substring_index(column.cast("string"), ".", 1)
    if (source_type, target_type) == ("timestamp_ntz", "timestamp"):
        return F.concat(column.cast("string"), F.lit("Z")).cast("timestamp")
    if (source_type, target_type) == ("string", "timestamp"):
        # Treat strings without a time zone as UTC.
        utc_casts = (
            F.concat(column, F.lit(suffix)).try_cast("timestamp")
            for suffix in ("Z", "T00:00:00Z")
        )
        return F.coalesce(*utc_casts, F.nullif(column, F.lit("")).cast("timestamp"))
    if source_type.startswith("struct") and target_type == "string":
        return F.to_json(column)
    return column.cast(target_type)


def scan_options(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Use recursive lookup for folders such as ``2025/01/31``, or partition discovery for ``name=value`` folders."""
    return {"recursiveFileLookup": not files.glob_exists(spark, f"{folder}/*=*")}


def read_dataset(
    spark: SparkSession, folder: str, merge_schemas: bool = True
) -> DataFrame:
    """Read all Parquet files under a folder, matching columns by name. Raise :class:`NoInputError` if none exist."""
    try:
        return spark.read.options(
            mergeSchema=merge_schemas, **scan_options(spark, folder)
        ).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise NoInputError(f"No input files in {folder}") from error
        raise


def read_csv_input(
    files_df: DataFrame, schema: InputSchema, require: Sequence[str] = ()
) -> DataFrame:
    """Read the listed CSV files with the declared schema, adding each row's ``source_file``."""
    df = csv_reports.read_csv_files(
        files_df, list(schema.columns), schema.needed(require), schema.name
    )
    return conform_to_schema(df, schema, keep=[F.col("source_file")])


def _scan(
    spark: SparkSession,
    source: str,
    schema: InputSchema,
    require: Sequence[str],
    dates: DateRange,
) -> DataFrame:
    def prune_partitions(df: DataFrame) -> DataFrame:
        can_prune = dates and schema.date_partition in df.columns
        return df.filter(dates.holds(F.col(schema.date_partition))) if can_prune else df

    if all(
        part.isidentifier() for part in source.split(".")
    ) and spark.catalog.tableExists(source):
        return prune_partitions(spark.table(source))
    first_file = files.find_first_file(spark, source)
    if f"{source}{first_file}".endswith(csv_reports.SUFFIXES):
        return read_csv_input(
            csv_reports.list_csv_files(spark, source), schema, require
        )
    df = read_dataset(spark, source, merge_schemas=False)
    if first_file == "":
        return df
    # The schema comes from a single footer. Other files may be missing required columns or have more optional ones.
    source_columns = resolve_source_columns(df, schema, require)
    options = scan_options(spark, source)
    sentinel_df = spark.read.schema(
        build_validation_schema(source_columns, schema, require)
    ).parquet(source, **options)
    validate_file_columns(prune_partitions(sentinel_df), schema.name)
    return prune_partitions(
        spark.read.schema(to_ddl(source_columns)).parquet(source, **options)
    )


def read_input(
    spark: SparkSession,
    source: str,
    schema: InputSchema,
    require: Sequence[str] = (),
    dates: DateRange = DateRange(),
) -> DataFrame:
    """Read a source with its declared schema, failing if any file is missing a required column.

    Date-partitioned sources are pruned to the partitions in ``dates``.
    """
    return conform_to_schema(
        _scan(spark, source, schema, require, dates), schema, require
    )


def read_billing(
    spark: SparkSession,
    source: str,
    require: Sequence[str] = (),
    dates: DateRange = DateRange(),
) -> DataFrame:
    """Read billing line items that start within ``dates``. Timestamps and amounts may be strings or native types."""
    billing_df = read_input(spark, source, BILLING, require, dates)
    return billing_df.filter(
        dates.holds_billing_time(F.col("line_item_usage_start_date"))
    )


def read_flow_logs(
    spark: SparkSession,
    source: str,
    require: Sequence[str] = (),
    dates: DateRange = DateRange(),
) -> DataFrame:
    """Read typed flow records that start within ``dates``. Text logs must first be converted by the ingest job."""
    return read_input(spark, source, FLOW_LOGS, require, dates).filter(
        dates.holds_second(F.col("start_epoch"))
    )


def read_whole_text_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """Read each plain or GZIP text file that Spark lists under ``root`` as one row, keyed by its relative path.

    Files are read whole because the header determines how the lines are parsed. Log files are only a few
    megabytes each, and GZIP is not splittable anyway.
    """
    root_length = len(files.absolute_path(spark, root).rstrip("/"))
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return reader.text(root, wholetext=True, recursiveFileLookup=True).select(
        F.substr(path, F.lit(root_length + 2)).alias("object_key"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("body"),
    )


def _list_skipped_files(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """Yield DataFrames of the files Spark skips: empty files and files whose names start with ``_``.

    Executors traverse the directory tree breadth-first. Names starting with a dot, ``_SUCCESS`` markers and folders
    starting with ``_`` are writer metadata and are excluded.
    """
    arrow_schema = pa.schema(
        {
            "object_key": pa.string(),
            "delivered_at": pa.timestamp("us", "UTC"),
            "body": pa.string(),
        }
    )

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["object_key"].to_pylist()
        ):
            for entry in list_folder(f"{root}/{folder}"):
                name, record = entry.base_name, None
                if not entry.is_file and name[0] not in "._":
                    record = {"object_key": f"{folder}{name}/"}
                elif (
                    entry.is_file
                    and (name[0] == "_" or not entry.size)
                    and name[0] != "."
                    and name != "_SUCCESS"
                ):
                    with open_file(f"{root}/{folder}{name}") as stream:
                        body = (
                            stream.read().decode(errors="replace") if entry.size else ""
                        )
                    record = {
                        "object_key": folder + name,
                        "delivered_at": entry.mtime,
                        "body": body,
                    }
                if record:
                    yield pa.RecordBatch.from_pylist([record], arrow_schema)

    folders_df = spark.range(1).select(F.lit("").alias("object_key"))
    while folder_count := folders_df.count():
        repartitioned_df = folders_df.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(
                scan_folders, "object_key string, delivered_at timestamp, body string"
            )
        )
        yield entries_df.filter("body IS NOT NULL")
        folders_df = entries_df.filter("body IS NULL")


def read_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read ``root`` with :func:`read_whole_text_files`, adding empty files and files whose names start with ``_``."""
    skipped_dfs = _list_skipped_files(spark, files.qualified_path(spark, root))
    return concat_batches(read_whole_text_files(spark, spark.read, root), *skipped_dfs)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir`` with its declared schema."""
    return read_input(spark, table_path(data_dir, name), TABLES[name])


def concat_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
