"""Behavioral segmentation of prescribers for targeting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

BEHAVIOR_FEATURES = ("sale_count", "product_count", "days_inactive")

NUM_SEGMENTS = 5
SEED = 42
MAX_ITERATIONS = 50
DOCTORS_PER_TASK = 2_000_000
MIN_TASKS = 8


@dataclass(frozen=True)
class Segmentation:
    """Each doctor's behavior features, standardised feature vector (`point`) and `segment`."""

    doctors: DataFrame

    def profiles(self) -> DataFrame:
        """Return the size and centroid of each segment."""
        centroid = array(*(avg(col("point")[i]) for i in range(len(BEHAVIOR_FEATURES))))
        return self.doctors.groupBy("segment").agg(
            count("*").alias("doctors"), centroid.alias("mean_point")
        )


def segment_doctors(
    spark: SparkSession, source: Source, num_segments: int = NUM_SEGMENTS
) -> Segmentation:
    """Cluster doctors with dated sales by frequency, product breadth and recency using k-means.

    Features are log-transformed and standardised so that a single very large account does not form
    its own cluster. Segments are numbered from 1 in order of their lowest doctor key.
    """
    behavior_df = _compute_behavior_features(open_star_schema(spark, source))
    log_features = [log1p(name) for name in BEHAVIOR_FEATURES]
    stat_exprs = (
        struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features
    )
    doctor_count, *feature_stats = behavior_df.agg(count("*"), *stat_exprs).first()
    scaled_features = (
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(
            log_features, feature_stats, strict=True
        )
    )
    doctors_df = behavior_df.withColumn("point", array(*scaled_features))
    if not any(has_variance for *_, has_variance in feature_stats):
        return Segmentation(doctors_df.withColumn("segment", lit(1)))

    # Collapse doctors with identical features into one weighted point. Partitioning and sorting by
    # the features alone makes the seeded initialisation reproducible.
    vector_cols = {"features": array_to_vector("point")}
    train_df = materialize(
        doctors_df.groupBy(*BEHAVIOR_FEATURES, "point")
        .count()
        .repartition(
            max(MIN_TASKS, doctor_count // DOCTORS_PER_TASK), *BEHAVIOR_FEATURES
        )
        .sortWithinPartitions(*BEHAVIOR_FEATURES)
        .withColumns(vector_cols)
    )
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=MAX_ITERATIONS, weightCol="count"
    ).fit(train_df)
    clustered_df = model.transform(doctors_df.withColumns(vector_cols))
    min_key_by_cluster = dict(
        clustered_df.groupBy("prediction").agg(F.min("doctor_key")).collect()
    )
    sorted_cluster_ids = lit(sorted(min_key_by_cluster, key=min_key_by_cluster.get))
    segment = array_position(sorted_cluster_ids, col("prediction")).cast("int")
    return Segmentation(
        clustered_df.select(*doctors_df.columns, segment.alias("segment"))
    )


def doctor_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescriber's frequency, product breadth, recency and segment (one of five)."""
    return segment_doctors(spark, source).doctors.drop("point")


def _compute_behavior_features(star: StarSchema) -> DataFrame:
    doctor_stats_df = materialize(
        star.dated_sales()
        .filter("doctor_key IS NOT NULL")
        .groupBy("doctor_key")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("product_key").alias("product_count"),
            F.max("date").alias("last_date"),
        )
    )
    latest_date = doctor_stats_df.agg(F.max("last_date")).scalar()
    return doctor_stats_df.withColumn(
        "days_inactive", datediff(latest_date, "last_date")
    ).drop("last_date")
