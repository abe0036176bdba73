"""Training, evaluation and scoring for the monthly segment revenue model.

The features include same-month spend and discount, so the model is meant for scoring
caller-supplied plans and scenarios. To forecast future months, see `forecasting.outlook`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starlens.forecasting.forest import (
    DEFAULT_FOREST_SETTINGS,
    IMPORTANCE_SCHEMA,
    Forest,
    ForestSettings,
    fit_forest,
)
from starlens.forecasting.metrics import error_metrics, mae, rmse
from starlens.forecasting.segments import (
    REGION_SORT_KEYS,
    TIME_SORT_KEYS,
    KEYS,
    LABEL_COLUMN,
    lag_features,
    prepare_model_data,
    with_train_test_split,
)
from starlens.session import create_local_df
from starlens.sources.storage import materialize, new_scratch_path
from starlens.sources.warehouse import Source

_METRICS_SCHEMA = (
    "train_rows bigint, test_rows bigint, feature_count int, baseline_rmse double, "
    "mae double, rmse double, r2 double"
)
_REGION_ERROR_SCHEMA = (
    "region string, test_rows bigint, actual_revenue double, baseline_rmse double, "
    "predicted_revenue double, mae double, rmse double"
)
_SCORE_SCHEMA = (
    "year int, quarter int, month int, region string, market_potential string, category string, "
    "performance_tier string, split string, actual_revenue double, predicted_revenue double"
)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its full dataset, with each row marked 'train' or 'test' in `split`."""

    model: Forest
    rows: DataFrame

    def test_predictions(self) -> DataFrame:
        return self.model.predict(self.rows.filter("split = 'test'"))

    def metrics(self) -> DataFrame:
        """Return one row of test set metrics, including the RMSE of the mean baseline."""
        return self.test_predictions().agg(
            lit(self.model.train_rows).cast("bigint").alias("train_rows"),
            count("*").alias("test_rows"),
            lit(len(self.model.features.names)).alias("feature_count"),
            rmse(LABEL_COLUMN, lit(self.model.mean_label)).alias("baseline_rmse"),
            *error_metrics(LABEL_COLUMN, "prediction"),
        )

    def errors_by_region(self) -> DataFrame:
        return (
            self.test_predictions()
            .groupBy("region")
            .agg(
                count("*").alias("test_rows"),
                F.sum(LABEL_COLUMN).alias("actual_revenue"),
                rmse(LABEL_COLUMN, lit(self.model.mean_label)).alias("baseline_rmse"),
                F.sum("prediction").alias("predicted_revenue"),
                mae(LABEL_COLUMN, "prediction").alias("mae"),
                rmse(LABEL_COLUMN, "prediction").alias("rmse"),
            )
        )

    def importances(self) -> DataFrame:
        return self.model.importances(self.rows.sparkSession)

    def publish(self, location: str) -> None:
        """Save the model with its metrics, test predictions and feature importances."""
        self.model.save(
            self.rows.sparkSession,
            location,
            metrics=self.metrics(),
            test_predictions=self.test_predictions(),
            importances=self.importances(),
        )


def train(
    spark: SparkSession,
    source: Source,
    sort_keys: Sequence[str] = REGION_SORT_KEYS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> TrainingResult | None:
    """Build features from the warehouse and train on the first 80% of rows by `sort_keys`.

    Returns None if the training set is empty.
    """
    df, features = prepare_model_data(spark, source)
    df = materialize(with_train_test_split(df, sort_keys))
    model = fit_forest(df.filter("split = 'train'"), features, LABEL_COLUMN, settings)
    return None if model is None else TrainingResult(model, df)


def train_forecaster(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Train the revenue model and return its holdout metrics (empty if there is no training data).

    If `location` is given, the model and its evaluation artifacts are published there.
    """
    result = train(spark, source)
    if result is None:
        return create_local_df(spark, [], _METRICS_SCHEMA)
    if location:
        result.publish(location)
    return result.metrics()


def feature_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the revenue model's features by importance."""
    result = train(spark, source)
    return (
        result.importances()
        if result
        else create_local_df(spark, [], IMPORTANCE_SCHEMA)
    )


def chronological_holdout(spark: SparkSession, source: Source) -> DataFrame:
    """Report per-region errors on a time-based holdout instead of the default region-based one."""
    result = train(spark, source, TIME_SORT_KEYS)
    if result is None:
        return create_local_df(spark, [], _REGION_ERROR_SCHEMA)
    return result.errors_by_region()


def predict_revenue(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Train and save the model (to a scratch path by default), then reload it to score all rows."""
    result = train(spark, source)
    if result is None:
        return create_local_df(spark, [], _SCORE_SCHEMA)
    location = location or new_scratch_path(spark, "revenue_model")
    result.model.save(spark, location)
    scored_df = Forest.load(spark, location).predict(result.rows, "predicted_revenue")
    return scored_df.select(
        *KEYS, "split", col(LABEL_COLUMN).alias("actual_revenue"), "predicted_revenue"
    )


def regression_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute error metrics per split for the naive lag-1 revenue forecast."""
    return (
        with_train_test_split(materialize(lag_features(spark, source)))
        .groupBy("split")
        .agg(
            count("*").alias("row_count"), *error_metrics(LABEL_COLUMN, "revenue_lag1")
        )
    )
