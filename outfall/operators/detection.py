"""Cost anomaly detection model and anomaly event generation."""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.functions.amounts import is_finite
from outfall.functions.identifiers import stable_id
from outfall.functions.times import start_timestamp
from outfall.operators import forest
from outfall.operators.billing import (
    COST_COLUMN,
    COST_KEYS,
    DAILY_COST_COLUMNS,
    USAGE_COLUMN,
)
from outfall.operators.features import filter_feature_rows
from outfall.operators.forest import NODE_COLUMNS, ForestSettings, TooFewRowsError
from outfall.operators.preprocessing import Preprocessor
from outfall.sources.columns import require_columns
from outfall.sources.schemas import to_ddl
from outfall.sources.versions import new_version, require_latest_version
from outfall.workspace import materialize

COST_SPIKE = "EgressCostSpike"
UNKNOWN_RESOURCE = "unknown"
SCORE_COLUMNS = ("raw_score", "anomaly_score", "is_anomaly")


@dataclass(frozen=True)
class CostModel:
    """An isolation forest bundled with its preprocessor and score offset to prevent training-serving skew."""

    preprocessor: Preprocessor
    nodes: pa.Table
    offset: float
    settings: ForestSettings

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ForestSettings = ForestSettings(),
        preprocessor: Preprocessor | None = None,
    ) -> "CostModel":
        """Train on feature rows. ``df`` is scanned several times, so it should be stored or materialized.

        If ``df`` already has a ``features`` column, pass the ``preprocessor`` that produced it.
        """
        if preprocessor is None:
            preprocessor = Preprocessor.fit(df)
            df = preprocessor.transform(df)
        training_result = forest.train(df, COST_KEYS, settings)
        return cls(
            preprocessor, training_result.nodes, training_result.offset, settings
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the score columns to a batch or stream of daily cost rows. Lower scores are more anomalous.

        Rows without a finite cost or usage amount are retained with null scores and are not flagged.
        """
        require_columns(df.columns, DAILY_COST_COLUMNS, "rows to score")
        feature_vector = self.preprocessor.vector()
        scores = forest.raw_scores(
            df.sparkSession, self.nodes, feature_vector, [self.settings.n_estimators]
        )
        raw_score = F.when(
            is_finite(F.col(COST_COLUMN)) & is_finite(F.col(USAGE_COLUMN)), scores[0]
        )
        return forest.flag_anomalies(df.withColumn("raw_score", raw_score), self.offset)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet tables in a new version under ``path``."""
        with new_version(
            spark, path, {"offset": self.offset, "settings": asdict(self.settings)}
        ) as folder:
            _write_model_artifacts(spark, folder, self.preprocessor, self.nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CostModel":
        """Load the latest model version under ``path``."""
        folder, metadata = require_latest_version(spark, path, "saved model")
        return cls(
            *_read_model_artifacts(spark, folder),
            metadata["offset"],
            ForestSettings(**metadata["settings"]),
        )


def _write_model_artifacts(
    spark: SparkSession,
    version_folder: str,
    preprocessor: Preprocessor,
    nodes: pa.Table,
) -> None:
    spark.createDataFrame(nodes).write.parquet(f"{version_folder}/nodes")
    preprocessor.save(spark, f"{version_folder}/preprocessor")


def _read_model_artifacts(
    spark: SparkSession, version_folder: str
) -> tuple[Preprocessor, pa.Table]:
    return (
        Preprocessor.load(spark, f"{version_folder}/preprocessor"),
        _read_nodes(spark, version_folder).toArrow(),
    )


def _read_nodes(spark: SparkSession, version_folder: str) -> DataFrame:
    return spark.read.schema(to_ddl(NODE_COLUMNS)).parquet(f"{version_folder}/nodes")


def read_latest_model_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the trees of the latest model version under ``path``, one row per node."""
    return _read_nodes(spark, require_latest_version(spark, path, "saved model").folder)


def fit_save_and_score(
    df: DataFrame, path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a model on materialized feature rows, save it under ``path``, and return the scored rows.

    The trees are saved and reloaded first, so a single scoring pass both calibrates the offset and produces the output.
    """
    spark = df.sparkSession
    preprocessor = Preprocessor.fit(df)
    metadata = {"settings": asdict(settings)}
    nodes = forest.fit_isolation_forest(preprocessor.transform(df), COST_KEYS, settings)
    with new_version(spark, path, metadata) as folder:
        _write_model_artifacts(spark, folder, preprocessor, nodes)
        uncalibrated_model = CostModel(
            *_read_model_artifacts(spark, folder), 0.0, settings
        )
        scored = materialize(
            uncalibrated_model.score(df).drop("anomaly_score", "is_anomaly")
        )
        metadata["offset"] = forest.compute_score_offset(scored, settings.contamination)
    return forest.flag_anomalies(scored, metadata["offset"])


def detect_anomalies(
    daily_costs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on and score the feature rows of a daily cost table without saving the model."""
    feature_rows = materialize(filter_feature_rows(daily_costs))
    training_result = forest.train(
        Preprocessor.fit(feature_rows).transform(feature_rows),
        COST_KEYS,
        settings,
        keep=feature_rows.columns,
    )
    return forest.flag_anomalies(training_result.scored, training_result.offset)


def filter_anomalies(scored: DataFrame) -> DataFrame:
    """Return the rows flagged as anomalies."""
    return scored.filter("is_anomaly = 1")


def with_event_fields(scored: DataFrame, anomaly_type: str = COST_SPIKE) -> DataFrame:
    """Add the anomaly event columns to each row. ``anomaly_type`` is null for rows that are not flagged."""
    return scored.withColumns(
        {
            "event_id": stable_id(*map(F.col, COST_KEYS)),
            "anomaly_type": F.when(F.col("is_anomaly") == 1, anomaly_type),
            "event_resource_id": F.coalesce("resource_id", F.lit(UNKNOWN_RESOURCE)),
            "cost_impact": F.col(COST_COLUMN),
            "event_time": start_timestamp(F.col("usage_date")),
        }
    )


def anomaly_events(scored: DataFrame, anomaly_type: str = COST_SPIKE) -> DataFrame:
    """Build one event per flagged row, nesting the scored row in a ``details`` struct."""
    return with_event_fields(filter_anomalies(scored), anomaly_type).select(
        "event_id",
        "anomaly_type",
        F.col("event_resource_id").alias("resource_id"),
        "cost_impact",
        "anomaly_score",
        "event_time",
        F.struct(*DAILY_COST_COLUMNS, *SCORE_COLUMNS).alias("details"),
    )


def run_summary(
    daily_costs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on and score a daily cost table, and return a single-row summary of the run.

    Insufficient training data is reported in ``training_status`` instead of raising an error.
    """
    daily_costs = materialize(daily_costs)
    feature_rows = filter_feature_rows(daily_costs)
    preprocessor = Preprocessor.fit(feature_rows)
    try:
        _, scored, offset = forest.train(
            preprocessor.transform(feature_rows), COST_KEYS, settings
        )
    except TooFewRowsError:
        scored, offset = feature_rows.withColumn("raw_score", F.lit(None)), None
    offset_column = F.lit(offset).cast("double")
    return scored.agg(
        F.lit("too_few_rows" if offset is None else "success").alias("training_status"),
        F.count("*").alias("row_count"),
        (daily_costs.count() - F.count("*")).alias("skipped_count"),
        F.when(F.count("*") > 0, preprocessor.width).otherwise(0).alias("num_features"),
        F.count_if(F.col("raw_score") < offset_column).alias("anomaly_count"),
        offset_column.alias("score_offset"),
    )
