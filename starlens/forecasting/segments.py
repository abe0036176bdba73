"""Training data for the revenue model: one row per month and market segment.

Only the first step reads the sales fact table. The row count is bounded by the calendar and four
categorical columns, so it does not grow with sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, lag, when

from starlens.forecasting.features import FeatureSpace
from starlens.functions.measures import decimal_literal, mean, sum_cents
from starlens.operators.keys import join_dimensions
from starlens.operators.ranking import with_position
from starlens.operators.rollups import aggregate_by_dimensions
from starlens.operators.rows import ascending
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

MONTH_KEYS = ("year", "quarter", "month")
REGION_SEGMENT_KEYS = ("market_potential", "category", "performance_tier")
CATEGORICAL_FEATURES = ("region", *REGION_SEGMENT_KEYS)
KEYS = (*MONTH_KEYS, *CATEGORICAL_FEATURES)

LABEL_COLUMN = "total_revenue"
LAGS = {"revenue_lag1": 1, "revenue_lag2": 2}
NUMERIC_FEATURES = (
    *MONTH_KEYS,
    "avg_discount",
    "total_marketing",
    "unique_doctors",
    *LAGS,
)

TRAIN_FRACTION = 0.8

# Sort orders for the train/test split: hold out either the last regions or the last months.
REGION_SORT_KEYS = ("region", *MONTH_KEYS)
TIME_SORT_KEYS = (*MONTH_KEYS, "region")


def modeling_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by month, region, market potential, product category and rep tier."""
    star = open_star_schema(spark, source)
    rep_tiers = star.reps.select("rep_key", "performance_tier")
    return aggregate_by_dimensions(
        join_dimensions(star.sales, [rep_tiers], "sale_id"),
        [
            star.dates.select("date_key", *MONTH_KEYS),
            star.territories.select("territory_key", "region", "market_potential"),
            star.products.select("product_key", "category"),
        ],
        count("*").alias("transaction_count"),
        sum_cents("revenue").cast("double").alias("total_revenue"),
        F.sum("quantity_sold").alias("total_quantity"),
        mean("discount_percent").alias("avg_discount"),
        sum_cents("marketing_spend").cast("double").alias("total_marketing"),
        count_distinct("doctor_key").alias("unique_doctors"),
        by=["performance_tier"],
    )


def lag_features(
    spark: SparkSession, source: Source, partition_by: Sequence[str] = ("region",)
) -> DataFrame:
    """Add two revenue lags within each `partition_by` group, then drop rows containing nulls.

    Within a region, the previous row is usually another segment of the same month. Partition by
    `CATEGORICAL_FEATURES` to lag each segment against its own earlier months instead.
    """
    order_by = [key for key in KEYS if key not in partition_by]
    window = Window.partitionBy(*partition_by).orderBy(*ascending(*order_by))
    lags = {
        name: lag(LABEL_COLUMN, offset).over(window) for name, offset in LAGS.items()
    }
    return modeling_extract(spark, source).withColumns(lags).dropna()


def prepare_model_data(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, FeatureSpace]:
    """Return the materialized null-free rows and a feature space fitted on all of them."""
    df = materialize(lag_features(spark, source))
    return df, FeatureSpace.learn(df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def with_train_test_split(
    df: DataFrame,
    order_by: Sequence[str] = REGION_SORT_KEYS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Number rows by `order_by`; label the first `train_fraction` 'train' and the rest 'test'."""
    is_train = col("position") <= col("total") * decimal_literal(train_fraction)
    return (
        with_position(df, order_by, REGION_SEGMENT_KEYS)
        .withColumn("split", when(is_train, "train").otherwise("test"))
        .drop("total")
    )


def one_hot_encode(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's one-hot indicators and the names of the four active ones."""
    df, feature_space = prepare_model_data(spark, source)
    active_names = array(
        *(expr(f"'{name}_' || {name}") for name in CATEGORICAL_FEATURES)
    )
    return df.select(
        *KEYS,
        feature_space.indicators().alias("indicators"),
        active_names.alias("active_names"),
    )


def assemble_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return labels and features, excluding quantity and sale count to avoid target leakage."""
    df, feature_space = prepare_model_data(spark, source)
    return df.select(
        *KEYS,
        col(LABEL_COLUMN).alias("label"),
        feature_space.values().alias("features"),
    )


def ordered_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return a deterministic train/test split that holds out the last regions."""
    return with_train_test_split(
        materialize(lag_features(spark, source).select(*KEYS, LABEL_COLUMN))
    )
