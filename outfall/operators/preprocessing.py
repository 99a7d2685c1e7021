"""Feature preprocessing for daily cost rows: standardized numeric columns followed by one-hot encoded categories."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from outfall.functions.amounts import total
from outfall.operators.billing import COST_COLUMN, USAGE_COLUMN
from outfall.sources.schemas import to_ddl

SCALED_COLUMNS = (COST_COLUMN, USAGE_COLUMN)
CATEGORY_TYPES = {
    "service_code": str,
    "region": str,
    "usage_type": str,
    "day_of_week": int,
    "month": int,
}

# Vectors are dense, so one row takes 800 KB at this limit. Higher cardinality indicates an identifier column.
MAX_CATEGORIES = 100_000

_FIXED_POINT_SCALE = 2.0**62

FEATURE_METADATA_COLUMNS = {
    "feature_index": "int",
    "feature_name": "string",
    "source_column": "string",
    "category": "string",
    "mean": "double",
    "scale": "double",
}


def _category_column(name: str) -> Column:
    date_extractors = {"day_of_week": F.weekday, "month": F.month}
    return (
        date_extractors[name]("usage_date").cast("string")
        if name in date_extractors
        else F.col(name)
    )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted scaling parameters and category vocabularies that define the feature vector layout.

    ``scaling`` maps each scaled column to its mean and scale. ``categories`` maps each categorical column
    to its values as strings, sorted ascending by the column's native type, with null last as its own category.
    """

    scaling: Mapping[str, tuple[float, float]]
    categories: Mapping[str, tuple[str | None, ...]]

    @classmethod
    def fit(cls, df: DataFrame, max_categories: int = MAX_CATEGORIES) -> "Preprocessor":
        """Fit the scaling parameters and category vocabularies. Scans ``df`` twice."""
        summaries = summarize_columns(df, max_categories)
        return cls(fit_scaler(df, summaries), fit_vocabulary(summaries))

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(self.scaling) + sum(map(len, self.categories.values()))

    def vector(self) -> Column:
        """Build the feature vector expression. Categories not seen during fitting are encoded as all zeros."""
        z_scores = F.array(
            *(
                (F.col(name) - mean) / scale
                for name, (mean, scale) in self.scaling.items()
            )
        )
        return F.concat(z_scores, *(self._one_hot(name) for name in self.categories))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column computed by :meth:`vector`."""
        return df.withColumn("features", self.vector())

    def unseen_count(self) -> Column:
        """Count the categorical values in each row that were not seen during fitting."""
        return sum((self._place(name) == 0).cast("int") for name in self.categories)

    def _place(self, name: str) -> Column:
        """Return the 1-based vocabulary index of a row's value, or 0 if the value is unseen."""
        values = self.categories[name]
        value = _category_column(name)
        vocabulary = F.from_json(F.lit(json.dumps(values)), "array<string>")
        return F.coalesce(
            F.array_position(vocabulary, value),
            F.lit(len(values) if None in values else 0),
        ).cast("int")

    def _one_hot(self, name: str) -> Column:
        # Slice [0, ..., 0, 1, 0, ..., 0] so the 1 lands at the category's index. Index 0 yields all zeros.
        size = len(self.categories[name])
        zeros = F.array_repeat(F.lit(0.0), size)
        return F.slice(
            F.concat(zeros, F.array(F.lit(1.0)), zeros),
            size + 2 - self._place(name),
            size,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one metadata row per feature as Parquet to ``path``, which must not already exist."""
        metadata_rows = [
            (name, name, None, mean, scale)
            for name, (mean, scale) in self.scaling.items()
        ]
        for name, values in self.categories.items():
            metadata_rows += [
                (f"{name}_{value}", name, value, None, None) for value in values
            ]
        columns = [range(len(metadata_rows)), *zip(*metadata_rows, strict=True)]
        table = pa.table(
            [list(column) for column in columns], names=list(FEATURE_METADATA_COLUMNS)
        )
        spark.createDataFrame(table, to_ddl(FEATURE_METADATA_COLUMNS)).coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        metadata_rows = sorted(
            read_feature_metadata(spark, path).collect(),
            key=lambda row: row.feature_index,
        )
        return cls(
            {
                row.source_column: (row.mean, row.scale)
                for row in metadata_rows
                if row.source_column in SCALED_COLUMNS
            },
            {
                name: tuple(
                    row.category for row in metadata_rows if row.source_column == name
                )
                for name in CATEGORY_TYPES
            },
        )


def read_feature_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved preprocessor as a DataFrame with one row per feature."""
    return spark.read.schema(to_ddl(FEATURE_METADATA_COLUMNS)).parquet(path)


def summarize_columns(df: DataFrame, max_categories: int = MAX_CATEGORIES) -> list[Row]:
    """Collect one summary row per scaled column and per ``category`` of each categorical column in a single pass.

    ``name`` is the source column. Rows for scaled columns include ``size``, ``total``, ``least`` and ``greatest``.
    Raises ``ValueError`` rather than truncating if there are too many categories for a dense vector.
    """

    def build_entry(name: str, category: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(name).alias("name"),
            category.alias("category"),
            amount.alias("amount"),
        )

    numeric_entries = [
        build_entry(name, F.lit(None), F.col(name)) for name in SCALED_COLUMNS
    ]
    category_entries = [
        build_entry(name, _category_column(name), F.lit(None))
        for name in CATEGORY_TYPES
    ]
    max_rows = len(numeric_entries) + max_categories
    summaries = (
        df.select(F.inline(F.array(*numeric_entries, *category_entries)))
        .groupBy("name", "category")
        .agg(
            F.count("amount").alias("size"),
            total("amount").alias("total"),
            F.min("amount").alias("least"),
            F.max("amount").alias("greatest"),
        )
        .take(max_rows + 1)
    )
    if len(summaries) > max_rows:
        raise ValueError(
            f"More than {max_categories} categories in {', '.join(CATEGORY_TYPES)}"
        )
    return summaries


def fit_scaler(
    df: DataFrame, summaries: Sequence[Row]
) -> dict[str, tuple[float, float]]:
    """Compute the mean and population standard deviation of each scaled column. Constant columns get scale 1.

    Floating-point sums depend on row order, and a last-digit change here would change every tree in the model. Both
    moments are therefore summed in fixed point, with deviations normalized by the column's range to avoid overflow.
    """
    scaling = dict.fromkeys(SCALED_COLUMNS, (0.0, 1.0))
    mean_squares = {}
    for stats in (summary for summary in summaries if summary.name in SCALED_COLUMNS):
        if stats.least == stats.greatest:
            scaling[stats.name] = (stats.least or 0.0, 1.0)
        else:
            mean, value_range = scaling[stats.name] = (
                stats.total / stats.size,
                stats.greatest - stats.least,
            )
            squares = (
                ((F.col(stats.name) - mean) / value_range) ** 2 * _FIXED_POINT_SCALE
            ).cast("long")
            mean_squares[stats.name] = (
                F.sum(squares.cast("decimal(28)")).cast("double")
                / _FIXED_POINT_SCALE
                / stats.size
            )
    if mean_squares:
        for name, mean_square in zip(
            mean_squares, df.agg(*mean_squares.values()).first(), strict=True
        ):
            mean, value_range = scaling[name]
            scaling[name] = (mean, value_range * math.sqrt(mean_square))
    return scaling


def fit_vocabulary(summaries: Sequence[Row]) -> dict[str, tuple[str | None, ...]]:
    """Return the distinct values of each categorical column, sorted ascending by native type with null last."""
    vocabulary = {}
    for name, native_type in CATEGORY_TYPES.items():
        values = {summary.category for summary in summaries if summary.name == name}
        vocabulary[name] = (
            *sorted(values - {None}, key=native_type),
            *(values & {None}),
        )
    return vocabulary
