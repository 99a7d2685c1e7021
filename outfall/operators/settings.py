"""Configuration diffs: the settings added, removed or modified by each recorded change."""

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.operators.temporal import SLICE_SECONDS
from outfall.workspace import materialize


def flatten_settings(configuration: Column) -> Column:
    """Flatten a JSON object into a map from JSON Pointer to non-object value. Return null for any other input.

    Values are canonicalized, so equal values yield equal strings. Uses a UDF as no built-in handles arbitrary nesting.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def to_canonical_json(value) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{json.dumps(key)}:{to_canonical_json(value[key])}"
                    for key in sorted(value)
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(to_canonical_json, value)) + "]"
        if not isinstance(value, Decimal):
            return json.dumps(value)
        sign, digits, exponent = value.as_tuple()
        significand = tuple(bytes(digits).rstrip(b"\0"))
        normalized = (
            Decimal((sign, significand, exponent + len(digits) - len(significand)))
            if value
            else Decimal(0)
        )
        return format(normalized, "f" if abs(normalized.adjusted()) < 21 else "e")

    def flatten_json(text: str | None) -> list[tuple[bytes, str]] | None:
        try:
            document = json.loads(
                text or "",
                parse_int=Decimal,
                parse_float=Decimal,
                parse_constant=reject_constant,
            )
            settings = []
            objects = [("", document)] if isinstance(document, dict) else []
            for pointer, members in objects:
                for key, value in members.items():
                    child_pointer = (
                        f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}"
                    )
                    if isinstance(value, dict):
                        objects.append((child_pointer, value))
                    else:
                        settings.append(
                            (
                                child_pointer.encode(errors="backslashreplace"),
                                to_canonical_json(value),
                            )
                        )
        except (ValueError, ArithmeticError, RecursionError):
            return None
        return settings if objects else None

    @F.arrow_udf("map<string,string>")
    def flatten_batch(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            map(flatten_json, json_strings.to_pylist()),
            pa.map_(pa.string(), pa.string()),
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return flatten_batch.asNondeterministic()(configuration)


def diff_settings(history_df: DataFrame) -> DataFrame:
    """Return one row per change and setting that differs from the resource's previous parseable configuration.

    Changes are ordered within time slices, and only the first and last of each slice are compared across slices,
    so no single task receives the full history of a frequently changed resource.
    """
    flattened_df = history_df.select(
        "resource_id",
        "capture_time",
        "change_id",
        flatten_settings(F.col("configuration")).alias("settings"),
    )
    slice_window = Window.partitionBy("resource_id", "slice").orderBy(
        "capture_time", "change_id"
    )
    snapshot = F.struct("change_id", "settings")
    sliced_df = materialize(
        flattened_df.filter("settings IS NOT NULL")
        .withColumn("slice", F.floor(F.unix_seconds("capture_time") / SLICE_SECONDS))
        .withColumns(
            {
                "before": F.lag(snapshot).over(slice_window),
                "ends_slice": F.lead(F.lit(1)).over(slice_window).isNull(),
            }
        )
    )
    resource_window = Window.partitionBy("resource_id").orderBy(
        "capture_time", "change_id"
    )
    boundaries_df = sliced_df.filter("before IS NULL OR ends_slice").withColumn(
        "carried", F.lag(snapshot).over(resource_window)
    )
    slice_starts_df = (
        boundaries_df.filter("before IS NULL")
        .withColumn("before", F.col("carried"))
        .drop("carried")
    )
    with_previous_df = sliced_df.unionByName(slice_starts_df).filter(
        "before IS NOT NULL"
    )

    value_pairs = F.map_zip_with(
        "before.settings",
        "settings",
        lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    changed_pairs = F.map_filter(
        value_pairs, lambda _, pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
    is_added = F.isnull("pair.old_value")
    is_removed = F.isnull("pair.new_value")
    change_type = (
        F.when(is_added, "added").when(is_removed, "removed").otherwise("changed")
    )
    return with_previous_df.select(
        "*", F.explode(changed_pairs).alias("setting", "pair")
    ).select(
        *("change_id", "setting", "resource_id", "capture_time"),
        F.col("before.change_id").alias("previous_change_id"),
        change_type.alias("difference"),
        "pair.*",
    )
