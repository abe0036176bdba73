"""Revenue forecasts for future months, per region and product category.

These models use only features available before a month starts: the month of the year and the
series' revenue in the previous two months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lit, month, months_between, trunc

from starlens.forecasting.features import FeatureSpace
from starlens.forecasting.forest import (
    DEFAULT_FOREST_SETTINGS,
    Forest,
    ForestSettings,
    fit_forest,
)
from starlens.forecasting.metrics import mae, rmse
from starlens.forecasting.segments import LAGS
from starlens.functions.measures import sum_cents
from starlens.operators.rows import union_all
from starlens.session import map_concurrently, create_local_df
from starlens.sources.storage import materialize, new_scratch_path
from starlens.sources.tables import publish_table
from starlens.sources.warehouse import Source, open_star_schema

SERIES_KEYS = ["region", "category"]

MONTHS_PER_QUARTER = 3
BACKTEST_FOLDS = 4
VALIDATION_MONTHS = 6
TUNING_GRID = tuple(
    ForestSettings(trees, depth) for trees in (20, 100) for depth in (5, 10)
)

_FORECAST_SCHEMA = "region string, category string, horizon int, month_start date, forecast_revenue double"
_BACKTEST_SCHEMA = (
    "test_start date, train_rows bigint, mean_label double, region string, category string, "
    "month_start date, revenue double, revenue_lag1 double, prediction double"
)
_TUNING_SCHEMA = (
    "tree_count int, max_depth int, train_rows bigint, validation_rows bigint, "
    "baseline_rmse double, rmse double, chosen boolean"
)


@dataclass(frozen=True)
class TuningTrial:
    """A candidate model and its validation metrics."""

    model: Forest
    validation_rows: int
    baseline_rmse: float
    rmse: float


def monthly_series_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build gap-filled monthly revenue per region and category, with one- and two-month lags.

    Every series covers the full sales date range except the first two months, which are used only
    to compute lags.
    """
    star = open_star_schema(spark, source)
    monthly_revenue_df = materialize(
        star.dated_sales()
        .join(star.territories, "territory_key")
        .join(star.products, "product_key")
        .dropna(subset=SERIES_KEYS)
        .groupBy(*SERIES_KEYS, trunc("date", "month").alias("month_start"))
        .agg(sum_cents("revenue").alias("revenue"))
    )
    date_range_df = monthly_revenue_df.selectExpr(
        "struct(min(month_start) AS first, max(month_start) AS last)"
    )
    date_spine_df = (
        monthly_revenue_df.select(*SERIES_KEYS)
        .distinct()
        .withColumn("span", date_range_df.scalar())
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(span.last, span.first)))) AS n"
        )
        .selectExpr(*SERIES_KEYS, "add_months(span.first, n) AS month_start")
    )
    window = Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    return (
        date_spine_df.join(monthly_revenue_df, [*SERIES_KEYS, "month_start"], "left")
        .withColumn("revenue", expr("double(coalesce(revenue, 0))"))
        .withColumns(
            {name: lag("revenue", offset).over(window) for name, offset in LAGS.items()}
        )
        .dropna()
    )


def next_quarter_forecast(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Forecast the three months after the last sale, then publish and return the result.

    Forecasting is recursive: each month's prediction is a lag feature for the next. The table is
    written to `location`, or to a scratch path by default.
    """
    series_df, features = _prepare_series_features(spark, source)
    model = fit_forest(series_df, features, "revenue", settings)
    forecast_df = (
        _forecast_recursively(model, series_df.filter("age = 0"), MONTHS_PER_QUARTER)
        if model
        else create_local_df(spark, [], _FORECAST_SCHEMA)
    )
    return publish_table(
        forecast_df, location or new_scratch_path(spark, "forecast")
    ).read()


def backtest_predictions(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Predict each of the last four three-month folds with a model trained only on earlier data."""
    series_df, features = _prepare_series_features(spark, source)
    empty_df = create_local_df(spark, [], _BACKTEST_SCHEMA)

    def predict_fold(fold_index: int) -> DataFrame:
        max_test_age = (fold_index + 1) * MONTHS_PER_QUARTER - 1
        model = fit_forest(
            series_df.filter(f"age > {max_test_age}"), features, "revenue", settings
        )
        if model is None:
            return empty_df
        test_df = series_df.filter(
            f"age DIV {MONTHS_PER_QUARTER} = {fold_index}"
        ).withColumns(
            {
                "test_start": expr(f"add_months(month_start, age - {max_test_age})"),
                "train_rows": lit(model.train_rows).cast("bigint"),
                "mean_label": lit(model.mean_label),
            }
        )
        return model.predict(test_df).select(empty_df.columns)

    return union_all(map_concurrently(spark, predict_fold, range(BACKTEST_FOLDS)))


def rolling_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compare out-of-time error per fold against the mean and previous-month baselines."""
    return (
        backtest_predictions(spark, source)
        .groupBy("test_start", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            rmse("revenue", "mean_label").alias("mean_rmse"),
            rmse("revenue", "revenue_lag1").alias("naive_rmse"),
            mae("revenue", "prediction").alias("mae"),
            rmse("revenue", "prediction").alias("rmse"),
        )
    )


def tune_forest(
    spark: SparkSession,
    source: Source,
    param_grid: Sequence[ForestSettings] = TUNING_GRID,
) -> list[TuningTrial]:
    """Grid search, validating on the last six months. Sort trials by RMSE, then by model size."""
    series_df, features = _prepare_series_features(spark, source)
    train_df = series_df.filter(f"age >= {VALIDATION_MONTHS}")
    if train_df.isEmpty():
        return []

    def run_trial(settings: ForestSettings) -> TuningTrial:
        model = fit_forest(train_df, features, "revenue", settings)
        metrics_df = model.predict(series_df.filter(f"age < {VALIDATION_MONTHS}")).agg(
            count("*"),
            rmse("revenue", lit(model.mean_label)),
            rmse("revenue", "prediction"),
        )
        return TuningTrial(model, *metrics_df.first())

    def sort_key(trial: TuningTrial) -> tuple[float, int, int]:
        return trial.rmse, trial.model.settings.trees, trial.model.settings.max_depth

    return sorted(map_concurrently(spark, run_trial, param_grid), key=sort_key)


def forest_tuning(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Report validation RMSE per tree count and max depth, flagging the best trial as `chosen`.

    If `location` is given, the best model is saved there with its hyperparameters.
    """
    trials = tune_forest(spark, source)
    if location and trials:
        trials[0].model.save(spark, location)
    rows = (
        (
            trial.model.settings.trees,
            trial.model.settings.max_depth,
            trial.model.train_rows,
            trial.validation_rows,
            trial.baseline_rmse,
            trial.rmse,
            rank == 0,
        )
        for rank, trial in enumerate(trials)
    )
    return create_local_df(spark, rows, _TUNING_SCHEMA)


def _prepare_series_features(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, FeatureSpace]:
    """Return the series with `month` and `age` (months before the latest), and its features."""
    latest_month = F.max("month_start").over(Window.partitionBy(*SERIES_KEYS))
    series_df = materialize(
        monthly_series_features(spark, source).withColumns(
            {
                "month": month("month_start"),
                "age": months_between(latest_month, "month_start").cast("int"),
            }
        )
    )
    return series_df, FeatureSpace.learn(series_df, ["month", *LAGS], SERIES_KEYS)


def _forecast_recursively(
    model: Forest, latest_df: DataFrame, num_months: int
) -> DataFrame:
    """Forecast each series month by month from its latest row, accumulating results in `ahead`."""
    forecast_df = latest_df.selectExpr("*", "array() AS ahead")
    for horizon in range(1, num_months + 1):
        next_month_df = forecast_df.selectExpr(
            *SERIES_KEYS,
            "ahead",
            "add_months(month_start, 1) AS month_start",
            "month % 12 + 1 AS month",
            "revenue AS revenue_lag1",
            "revenue_lag1 AS revenue_lag2",
        )
        forecast_expr = (
            f"struct({horizon} AS horizon, month_start, revenue AS forecast_revenue)"
        )
        forecast_df = model.predict(next_month_df, "revenue").withColumn(
            "ahead", expr(f"concat(ahead, array({forecast_expr}))")
        )
    return forecast_df.selectExpr(*SERIES_KEYS, "inline(ahead)")
