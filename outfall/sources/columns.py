"""Validate that every file in a source has the required columns.

Spark infers the schema from one Parquet footer and reads columns missing from other files as null. To detect those
files, each required column is given a sentinel default value that never occurs in real data.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outfall.sources.schemas import to_ddl

# Missing-column sentinels by type. Each is outside the range of real data, so min/max statistics skip valid files.
_MISSING_SENTINELS = {
    "string": r"'\U0010FFFFabsent'",
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "float": "-3.4028E38F",
    "double": "-1.7976E308D",
    "timestamp": "TIMESTAMP '9999-12-31 23:59:59.999991Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999991'",
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns that are not in ``available``."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(
            f"The {source_name} lack required columns: {', '.join(missing)}"
        )


def schema_with_sentinels(
    columns: Mapping[str, str], required: Iterable[str]
) -> StructType:
    """Build a Parquet read schema in which ``required`` columns missing from a file default to sentinel values."""
    schema = StructType.fromDDL(to_ddl(columns))
    for name in required:
        if columns[name] in _MISSING_SENTINELS:
            schema[name].metadata = dict.fromkeys(
                ("CURRENT_DEFAULT", "EXISTS_DEFAULT"), _MISSING_SENTINELS[columns[name]]
            )
    return schema


def _missing_column_flags(df: DataFrame) -> dict[str, Column]:
    sentinels = {
        field.name: field.metadata.get("EXISTS_DEFAULT") for field in df.schema
    }
    return {
        name: F.col(name).eqNullSafe(F.expr(sentinel))
        for name, sentinel in sentinels.items()
        if sentinel
    }


def _missing_columns_check(df: DataFrame, source_name: str) -> tuple[Column, Column]:
    """Return a predicate for rows whose file is missing required columns, and an error message listing them."""
    missing_flags = _missing_column_flags(df)
    any_missing = F.lit(False)
    for is_missing in missing_flags.values():
        any_missing |= is_missing
    names = F.concat_ws(
        ", ", *(F.when(is_missing, name) for name, is_missing in missing_flags.items())
    )
    return any_missing, F.format_string(
        f"The {source_name} in %s lack required columns: %s", F.input_file_name(), names
    )


def validate_file_columns(sentinel_df: DataFrame, source_name: str) -> None:
    """Raise :class:`MissingColumnsError` if any file is missing a column. Only the footers of valid files are read."""
    any_missing, message = _missing_columns_check(sentinel_df, source_name)
    if (
        first_error := sentinel_df.filter(any_missing)
        .select(message.alias("message"))
        .agg(F.min("message"))
        .first()[0]
    ):
        raise MissingColumnsError(first_error)


def validate_stream_columns(sentinel_df: DataFrame, source_name: str) -> DataFrame:
    """Return a stream that fails on the first file with a missing required column.

    Using ``input_file_name()`` makes the check non-deterministic, which stops Spark pushing later filters below it.
    """
    any_missing, message = _missing_columns_check(sentinel_df, source_name)
    return sentinel_df.filter(F.assert_true(~any_missing, message).isNull())
