"""Distributed exact quantiles using iterative histogram refinement.

Spark's ``percentile`` keeps every distinct value of a group in one task. Here each quantile has a
*bracket*, a value range known to contain it. Each pass builds an equal-width histogram over the bracket and
narrows it to the bin containing the quantile's rank, until only the two adjacent values remain.
Counts are partially aggregated before the shuffle, so large groups and frequent values do not cause skew.
With the default bin count, a trillion values take three or four passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.functions.amounts import decimal_literal, is_finite
from outfall.operators.joins import broadcast_if_small, lookup_join
from outfall.workspace import materialize

HISTOGRAM_BINS = 65_536

# The relative rank error of an estimate is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# `inside` counts a bracket's values from `low` to `high`. The quantile is interpolated by `fraction` between the
# value at index `rank` in the bracket and the next. Once a bracket converges, those two values are `low` and `high`.
_TARGET_COLUMNS = ("quantile", "row_count", "fraction")
_BRACKET_COLUMNS = (*_TARGET_COLUMNS, "rank", "low", "high", "inside")


def approximate_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return named aggregate expressions that estimate the quantiles in a single pass using one mergeable sketch."""
    estimates = F.percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
    cells: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return one row per group with ``row_count`` and a column for each named quantile.

    Quantile p of n finite values is interpolated linearly at position p(n - 1) of their sorted order.
    ``df`` is scanned once per pass, so it should be stored or materialized.
    """
    values_df = df.filter(is_finite(F.col(column))).select(
        *group_cols, F.col(column).cast("double").alias("value")
    )
    brackets_df = _init_brackets(values_df, quantiles, group_cols)
    converged_df = None
    while True:
        narrowed_df = materialize(
            _narrow_brackets(values_df, brackets_df, group_cols, cells)
        )
        newly_converged_df = narrowed_df.filter("inside = 0")
        brackets_df = narrowed_df.filter("inside > 0")
        converged_df = (
            newly_converged_df
            if converged_df is None
            else converged_df.unionByName(newly_converged_df)
        )
        if brackets_df.isEmpty():
            break
    interpolated = F.col("low") + F.col("fraction") * (F.col("high") - F.col("low"))
    return converged_df.groupBy(*group_cols).agg(
        F.coalesce(F.max("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.max(F.when(F.col("quantile") == name, interpolated)).alias(name)
            for name in quantiles
        ),
    )


def _init_brackets(
    values_df: DataFrame, quantiles: Mapping[str, float], group_cols: Sequence[str]
) -> DataFrame:
    targets = [
        F.struct(F.lit(name).alias("quantile"), decimal_literal(p).alias("p"))
        for name, p in quantiles.items()
    ]
    position = F.col("p") * (F.col("inside") - 1)
    return (
        values_df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("inside"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select("*", F.inline(F.array(*targets)))
        .withColumns(
            {
                "row_count": F.col("inside"),
                "rank": F.floor(position).cast("long"),
                "fraction": (position % 1).cast("double"),
            }
        )
        .select(*group_cols, *_BRACKET_COLUMNS)
    )


def _narrow_brackets(
    values_df: DataFrame, brackets_df: DataFrame, group_cols: Sequence[str], cells: int
) -> DataFrame:
    if group_cols:
        joined_df = lookup_join(
            values_df, broadcast_if_small(brackets_df), group_cols, "inner"
        )
    else:
        brackets_subquery = brackets_df.agg(
            F.collect_list(F.struct(*_BRACKET_COLUMNS))
        ).scalar()
        joined_df = values_df.withColumn("brackets", brackets_subquery).select(
            "value", F.inline("brackets")
        )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    equal_width_bin = F.floor(F.try_divide(value - low, high - low) * cells)
    bin_key = F.when(F.col("inside") <= cells, value).otherwise(equal_width_bin)
    histogram_df = (
        joined_df.filter(value.between(low, high))
        .groupBy(*group_cols, *_TARGET_COLUMNS, "rank", bin_key.alias("cell"))
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )

    bin_window = Window.partitionBy(*group_cols, "quantile").orderBy("cell")
    rank, bin_size, bin_min, bin_max = map(F.col, ("rank", "size", "least", "greatest"))
    target_bins_df = histogram_df.withColumns(
        {
            "rank": rank - (F.sum(bin_size).over(bin_window) - bin_size),
            "following": F.coalesce(F.lead(bin_min).over(bin_window), bin_max),
        }
    ).filter(rank.between(0, bin_size - 1))

    is_last_in_bin = rank == bin_size - 1
    return target_bins_df.select(
        *group_cols,
        *_TARGET_COLUMNS,
        "rank",
        F.when(is_last_in_bin, bin_max).otherwise(bin_min).alias("low"),
        F.when(is_last_in_bin, F.col("following")).otherwise(bin_max).alias("high"),
        F.when(is_last_in_bin | (bin_min == bin_max), 0)
        .otherwise(bin_size)
        .alias("inside"),
    )
