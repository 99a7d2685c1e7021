"""Join and ranking helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.workspace import materialize

# Broadcast threshold in rows, equivalent to tens of megabytes for a narrow table.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize and count a narrow table, then hint a broadcast join if it is small or a sort-merge join if not.

    Without a hint, Spark relies on a size estimate that ignores aggregations and explodes, and corrects it
    only after it has started shuffling the large side.
    """
    df = materialize(df)
    return df.hint("broadcast" if df.count() <= max_rows else "merge")


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its single matching ``lookup_table`` row, using null-safe equality on ``keys``.

    Adaptive query execution (AQE) does not split a skewed key if the join shares its partitioning with an
    upstream aggregate or a downstream window. The null-safe comparison gives the join its own exchanges,
    so AQE can broadcast a small table or split a skewed key.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_table.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per input task.
    This requires a sort by ``keys``, which is fastest with the highest-cardinality key first.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_k(df: DataFrame, measure: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``measure``, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(F.desc(measure), tie_breaker).limit(k)
    sort_struct = F.struct(
        (-F.col(measure)).alias("measure"), tie_breaker, F.struct("*").alias("row")
    )
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(sort_struct)).alias("podium")
    )
    ranked = sorted_rows.select(F.posexplode("podium.row").alias("index", "row"))
    return ranked.select((F.col("index") + 1).alias("place"), "row.*")
