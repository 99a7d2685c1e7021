"""Shared streaming utilities: a file source and a checkpointed ``foreachBatch`` sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from outfall.sources.columns import validate_stream_columns
from outfall.sources.readers import (
    NoInputError,
    build_validation_schema,
    conform_to_schema,
    read_dataset,
    scan_options,
    resolve_source_columns,
)
from outfall.sources.schemas import InputSchema
from outfall.sources.tables import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

# Session config key for the maximum bytes read per micro-batch. It rate-limits a backlog without dropping data.
BATCH_BYTES_SETTING = "spark.outfall.maxBytesPerTrigger"


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts files of any age. By default, Spark skips files a week older than the newest seen."""
    return spark.readStream.options(
        maxFileAge="3650000d",
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(32 << 30)),
    )


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: InputSchema,
    require: Sequence[str] = (),
    with_others: bool = False,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, reading each once and conforming it to the declared schema.

    The stream fails if a file is missing a required column. ``with_others`` adds ``other_columns``, a JSON object of
    each row's values for the undeclared columns present in the directory's files when the stream starts.
    """
    try:
        columns = resolve_source_columns(
            read_dataset(spark, source_dir, merge_schemas=False), schema, require
        )
    except NoInputError:
        columns, source_dtypes = dict(schema.columns), []
    else:
        source_dtypes = (
            spark.read.parquet(
                source_dir, mergeSchema=True, recursiveFileLookup=True
            ).dtypes
            if with_others
            else []
        )
    extra_columns = {
        name: dtype for name, dtype in sorted(source_dtypes) if name not in columns
    }
    reader = stream_reader(spark).schema(
        build_validation_schema(columns | extra_columns, schema, require)
    )
    validated_df = validate_stream_columns(
        reader.parquet(source_dir, **scan_options(spark, source_dir)), schema.name
    )
    extra_json = F.to_json(
        F.struct([F.col(f"`{name}`") for name in extra_columns])
    ).alias("other_columns")
    return conform_to_schema(
        validated_df, schema, keep=[extra_json] if with_others else []
    )


def for_each_batch(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    The stream resumes from ``checkpoint`` and triggers every ``interval``, or runs until it has caught up.
    Operations in the handler are not pushed down to the file scan, so apply filters and projections to ``stream``.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Spark stores the query ID in the checkpoint, so it is stable across restarts.
        handler(
            batch_df,
            BatchId(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_number,
            ),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
