"""Partitioned Parquet tables whose interrupted writes can be retried without losing or duplicating rows.

A table is a plain directory of ``name=value`` partitions, compatible with any Parquet reader. Concurrent
writers are not supported.

Aggregate tables ingest a batch by appending its partial aggregates, so the cost of a late record does not grow
with table size. Until those partitions are compacted a key may have several rows, which this module merges on read.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.operators.joins import lookup_join
from outfall.sources import files
from outfall.sources.schemas import to_ddl

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """Schema, key and partitioning of a stored table.

    ``columns`` includes the partition columns, whose values must be dates, numbers or path-safe strings.
    ``derived`` defines the columns used only for partitioning. Rows with the same ``key`` must belong to
    the same partition. ``merge`` returns the aggregate expressions that combine rows with the same key.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    order_by: tuple[str, ...] = ()
    merge: Callable[[], Sequence[Column]] | None = None

    def at(self, spark: SparkSession, path: str) -> "StoredTable":
        """Return the table with this layout at ``path``."""
        return StoredTable(spark, path, self)


@dataclass(frozen=True)
class BatchId:
    """Identifier of a streaming micro-batch. A batch replayed after a restart keeps its ID."""

    stream: str
    number: int

    def is_among(self, last_applied: Mapping[str, int]) -> bool:
        """Return whether this batch is already applied, given each stream's last applied batch number."""
        return self.number <= last_applied.get(self.stream, -1)


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(
            [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            ]
        )
        .limit(0)
    )


@dataclass(frozen=True)
class StoredTable:
    """A table on shared storage. Partitions are named by their folders, as in ``usage_date=2025-01-07``.

    The methods that compare rows with stored ones first look at which partitions the rows belong to, and
    so read them twice. Materialize rows that are costly to compute.
    """

    spark: SparkSession
    path: str
    layout: TableLayout

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return files.glob_exists(
            self.spark, f"{self.path}/{self.layout.partition_by[0]}=*"
        )

    def partitions(self) -> list[str]:
        """Return the stored partitions from a directory listing, sorted lexicographically."""
        patterns = [f"{name}=*" for name in self.layout.partition_by]
        paths = files.glob_paths(self.spark, "/".join([self.path, *patterns]))
        return sorted(map(self._partition_name, paths))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partitions of ``df``. The result is bounded by the date range or bucket count."""
        names = self.layout.partition_by
        values = [self._column(name).cast("string") for name in names]
        return sorted(
            "/".join(
                f"{name}={value or _NULL_PARTITION}"
                for name, value in zip(names, row, strict=True)
            )
            for row in df.select(values).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table or partition is treated as empty."""
        return self._own_columns(self.scan(partitions))

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the derived partition columns to allow partition pruning."""
        if self.layout.merge and (unmerged := self.unmerged()):
            requested = set(self.partitions() if partitions is None else partitions)
            grouped = self._files(requested & unmerged).groupBy(
                *self.layout.key, *self.layout.derived
            )
            return self._files(requested - unmerged).unionByName(
                grouped.agg(*self.layout.merge())
            )
        return self._files(partitions)

    def unmerged(self) -> set[str]:
        """Return the uncompacted partitions, which may contain several rows per key."""
        return set(
            (self._note("staged") or self._note("published")).get("unmerged", ())
        )

    def write(
        self, df: DataFrame, mode: str = "overwrite", clustered: bool = False
    ) -> None:
        """Write ``df`` with dynamic partition overwrite, or append it if ``mode`` is ``append``.

        Rows are shuffled so that small partitions get one file and large ones are split across tasks. Set
        ``clustered`` to skip the rebalance when ``df`` was read from a table with the same partitioning.
        """
        self.recover()
        self._write(df, mode, clustered)

    def replace(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Write ``df`` with :meth:`write`, then truncate any of ``partitions`` that received no rows."""
        self.write(df)
        self._empty(set(partitions) - set(self.partitions_of(df)))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df`` in an all-or-nothing commit, unless ``batch`` is already applied. No stored rows are read.

        The rows are written once, to staging in their final layout, then recorded in a manifest and moved into place.
        """
        last_applied = self.recover()
        if batch and batch.is_among(last_applied):
            return
        with files.staging_folder(self.spark, self._staging) as name:
            staging_table = self.layout.at(self.spark, f"{self._staging}/{name}/rows")
            staging_table._write(df, "append")
            overlapping = (
                self._existing_folders(staging_table.partitions())
                if self.layout.merge
                else []
            )
            self._commit(
                {"folder": name},
                last_applied,
                batch,
                self.unmerged().union(map(self._partition_name, overlapping)),
            )

    def compact(self) -> None:
        """Rewrite the :meth:`unmerged` partitions with one row per key."""
        self.rewrite(sorted(self.unmerged()), lambda merged_df: merged_df)

    def unseen(self, df: DataFrame, made_from: DataFrame | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table.

        Only the affected partitions are scanned. Pass the upstream DataFrame as ``made_from`` to derive
        those partitions from it instead, if it is cheaper to evaluate.
        """
        if not self.exists():
            return df
        return self._without_keys(
            df, self.read(self.partitions_of(df if made_from is None else made_from))
        )

    def append_new(self, df: DataFrame, made_from: DataFrame | None = None) -> None:
        """Append only the :meth:`unseen` rows, making reruns idempotent."""
        self.write(self.unseen(df, made_from), mode="append")

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert ``df`` by key in a single :meth:`rewrite`."""
        df = self._own_columns(df)
        self.rewrite(
            self.partitions_of(df),
            lambda existing_df: self._without_keys(existing_df, df).union(df),
            batch,
        )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        Partition overwrite is not atomic and destroys the transform's input, so the result is fully staged,
        recorded in a manifest and then copied into place. A failure before the manifest is written leaves
        the table unchanged; after that, :meth:`recover` completes the copy.

        Non-idempotent transforms, such as incrementing totals, must pass their ``batch`` and are skipped if
        it is already applied. Without a ``batch``, staging is bypassed when all the partitions are new, since
        there is no data to lose.
        """
        last_applied = self.recover()
        if not partitions or (batch and batch.is_among(last_applied)):
            return
        transformed_df = transform(self.read(partitions))
        if not batch and not self._existing_folders(partitions):
            self._write(transformed_df)
            return
        with files.staging_folder(self.spark, self._staging) as name:
            self._in_layout(transformed_df).write.parquet(
                f"{self._staging}/{name}/rows"
            )
            self._commit(
                {"folder": name, "partitions": list(partitions)},
                last_applied,
                batch,
                self.unmerged() - set(partitions),
            )

    def recover(self) -> dict[str, int]:
        """Complete any interrupted :meth:`append` or :meth:`rewrite` and return each stream's last applied batch."""
        staged = self._note("staged")
        published = self._note("published")
        if staged and staged != published:
            self._publish(staged)
        return (staged or published).get("applied", {})

    def _note(self, name: str) -> dict:
        return files.read_json(self.spark, f"{self._staging}/{name}.json") or {}

    def _commit(
        self,
        manifest: dict,
        last_applied: Mapping[str, int],
        batch: BatchId | None,
        unmerged: Collection[str],
    ) -> None:
        manifest |= {
            "applied": (
                {**last_applied, batch.stream: batch.number} if batch else last_applied
            ),
            "unmerged": sorted(unmerged),
        }
        files.write_json(self.spark, f"{self._staging}/staged.json", manifest)
        self._publish(manifest)

    def _files(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = self._existing_folders(partitions)
        if not paths:
            return empty_dataframe(self.spark, self.layout.columns)
        return (
            self.spark.read.schema(to_ddl(self.layout.columns))
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _write(
        self, df: DataFrame, mode: str = "overwrite", clustered: bool = False
    ) -> None:
        partition_by = self.layout.partition_by
        order_by = self.layout.order_by
        df = self._in_layout(df)
        if order_by:
            salt = F.xxhash64(*self.layout.key)
            df = df.repartitionByRange(*partition_by, *order_by, salt)
            df = df.sortWithinPartitions(*partition_by, *order_by)
        elif not clustered:
            df = df.hint("rebalance", *partition_by)
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, list(partition_by)
        )

    def _publish(self, manifest: dict) -> None:
        staged_path = f"{self._staging}/{manifest['folder']}/rows"
        if "partitions" in manifest:
            staged_df = self.spark.read.schema(to_ddl(self.layout.columns)).parquet(
                staged_path
            )
            self._write(staged_df)
            self._empty(
                set(manifest["partitions"]) - set(self.partitions_of(staged_df))
            )
        else:
            files.move_contents(self.spark, staged_path, self.path)
        files.write_json(self.spark, f"{self._staging}/published.json", manifest)

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate ``partitions`` explicitly, since dynamic overwrite skips partitions that receive no rows."""
        for partition_path in self._existing_folders(partitions):
            empty_df = empty_dataframe(self.spark, self.layout.columns).drop(
                *self.layout.partition_by
            )
            empty_df.write.parquet(partition_path, "overwrite")

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    def _existing_folders(self, partitions: Collection[str]) -> list[str]:
        return (
            files.glob_paths(self.spark, f"{self.path}/{{{','.join(partitions)}}}")
            if partitions
            else []
        )

    def _partition_name(self, partition_path: str) -> str:
        return "/".join(partition_path.split("/")[-len(self.layout.partition_by) :])

    def _column(self, name: str) -> Column:
        return (
            self.layout.derived[name]().alias(name)
            if name in self.layout.derived
            else F.col(name)
        )

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(
            [name for name in self.layout.columns if name not in self.layout.derived]
        )

    def _in_layout(self, df: DataFrame) -> DataFrame:
        return df.select(
            [
                self._column(name).cast(data_type)
                for name, data_type in self.layout.columns.items()
            ]
        )

    def _without_keys(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        return lookup_join(
            df, other_df.select(*self.layout.key), self.layout.key, "left_anti"
        )
