"""Model features derived from the daily cost table."""

from pyspark.sql import DataFrame, SparkSession

from outfall.operators import features
from outfall.operators.billing import COST_KEYS, USAGE_COLUMN
from outfall.operators.preprocessing import Preprocessor, read_feature_metadata
from outfall.plans.inputs import (
    load_cost_lines,
    compute_daily_costs,
    build_feature_table,
    prepare_model_input,
)
from outfall.workspace import new_temp_path


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily costs with day of week, day of month, month, ISO week and a weekend flag."""
    return features.calendar_features(
        compute_daily_costs(spark, data_dir).drop(USAGE_COLUMN)
    )


def usage_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily egress usage per service and region with one-day and seven-day lags."""
    return features.lag_features(load_cost_lines(spark, data_dir))


def usage_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily egress usage per service and region with a rolling average over the last seven observations."""
    return features.rolling_average(load_cost_lines(spark, data_dir))


def region_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily cost row's share of its region's egress usage for that day."""
    return features.region_share(compute_daily_costs(spark, data_dir))


def cost_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily costs with scaled and one-hot encoded features, as written by the feature job."""
    return build_feature_table(spark, data_dir, new_temp_path(spark, "features")).read()


def fitted_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a preprocessor, then read back the metadata for each feature vector index."""
    path = new_temp_path(spark, "preprocessor")
    Preprocessor.fit(prepare_model_input(spark, data_dir)).save(spark, path)
    return read_feature_metadata(spark, path)


def features_for_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the last seven days with a saved preprocessor fitted on the preceding days."""
    train_df, recent_df = features.split_recent(
        prepare_model_input(spark, data_dir), days=7
    )
    path = new_temp_path(spark, "preprocessor")
    Preprocessor.fit(train_df).save(spark, path)
    preprocessor = Preprocessor.load(spark, path)
    encoded_df = preprocessor.transform(
        recent_df.limit(0) if train_df.isEmpty() else recent_df
    )
    return encoded_df.select(
        *COST_KEYS, "features", preprocessor.unseen_count().alias("unseen_count")
    )
