"""Jobs that build features from the daily cost table and train a model on them."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.functions.times import DateRange
from outfall.operators.detection import CostModel
from outfall.operators.features import filter_feature_rows
from outfall.operators.forest import ForestSettings
from outfall.operators.preprocessing import MAX_CATEGORIES, Preprocessor
from outfall.sources import files, stores
from outfall.sources.readers import conform_to_schema, read_dataset
from outfall.sources.schemas import InputSchema
from outfall.sources.tables import StoredTable
from outfall.sources.versions import new_version, require_latest_version

_FEATURE_ROWS_SCHEMA = InputSchema("feature rows", stores.FEATURES.columns)

# Feature vectors depend on the preprocessor that produced them, so each feature table version stores its own.
_PREPROCESSOR_PATH = "_fitted/preprocessor"


def read_feature_rows(
    spark: SparkSession, daily_costs: str, dates: DateRange = DateRange()
) -> DataFrame:
    """Read the valid model input rows for ``dates`` from a daily cost table or Parquet files with its columns."""
    table = stores.DAILY_COSTS.at(spark, daily_costs)
    costs = conform_to_schema(
        table.read() if table.unmerged() else read_dataset(spark, daily_costs),
        stores.DAILY_COST_ROWS,
    )
    return filter_feature_rows(costs.filter(dates.holds(F.col("usage_date"))))


def store_features(
    df: DataFrame, preprocessor: Preprocessor, target: str, clustered: bool = False
) -> StoredTable:
    """Write feature rows and their vectors as a new table version, with one batch per ``usage_date``."""
    with new_version(
        df.sparkSession, target, {"num_features": preprocessor.width}
    ) as folder:
        table = stores.FEATURES.at(df.sparkSession, folder)
        table.write(preprocessor.transform(df), clustered=clustered)
        preprocessor.save(df.sparkSession, f"{folder}/{_PREPROCESSOR_PATH}")
    return table


def get_latest_feature_table(spark: SparkSession, features: str) -> StoredTable:
    """Return the latest version of the feature table."""
    return stores.FEATURES.at(
        spark, require_latest_version(spark, features, "stored features").folder
    )


def build_features(
    spark: SparkSession,
    daily_costs: str,
    target: str,
    max_categories: int = MAX_CATEGORIES,
) -> StoredTable:
    """Fit the preprocessor on the daily cost table and write a feature vector for every valid row.

    Vectors are dense, so exceeding ``max_categories`` raises an error.
    """
    df = read_feature_rows(spark, daily_costs)
    return store_features(
        df, Preprocessor.fit(df, max_categories), target, clustered=True
    )


def extend_features(
    spark: SparkSession,
    daily_costs: str,
    target: str,
    since: date | None,
    until: date | None = None,
) -> StoredTable:
    """Encode the days from ``since`` to ``until`` with the feature table's saved preprocessor, without refitting.

    Earlier batches are left unchanged, and unseen categories are encoded as all zeros.
    """
    table = get_latest_feature_table(spark, target)
    preprocessor = Preprocessor.load(spark, f"{table.path}/{_PREPROCESSOR_PATH}")
    df = read_feature_rows(spark, daily_costs, DateRange(since, until))
    table.write(preprocessor.transform(df), clustered=True)
    return table


def train_model(
    spark: SparkSession,
    features: str,
    model: str,
    settings: ForestSettings = ForestSettings(),
) -> CostModel:
    """Fit and calibrate an isolation forest on all stored features, and save it with its metrics."""
    folder = get_latest_feature_table(spark, features).path
    df = conform_to_schema(read_dataset(spark, folder), _FEATURE_ROWS_SCHEMA)
    preprocessor = Preprocessor.load(spark, f"{folder}/{_PREPROCESSOR_PATH}")
    fitted_model = CostModel.fit(df, settings, preprocessor)
    fitted_model.save(spark, model)
    metrics = {
        "training_status": "success",
        "num_features": preprocessor.width,
        "node_count": len(fitted_model.nodes),
        "score_offset": fitted_model.offset,
        **asdict(settings),
    }
    files.write_json(spark, f"{model}/metrics.json", metrics)
    return fitted_model
