"""Doctor coverage and territory-adjusted performance reports to inform rep reallocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from starlens.functions.measures import sum_cents
from starlens.operators.components import connected_components
from starlens.operators.lookups import MaterializedLookup
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

ADJUSTMENT_ITERATIONS = 10


def rep_coverage_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group reps into connected components by shared doctors, keyed by their minimum `rep_key`.

    Linking each of a doctor's reps to that doctor's minimum rep key (the anchor) gives the same
    components as linking them pairwise, with one edge per rep instead of one per pair. Skewed keys,
    such as a doctor served by every rep and the resulting giant component, are distributed across
    all tasks.
    """
    sales = open_star_schema(spark, source).sales
    rep_doctor_pairs = materialize(
        sales.select("rep_key", "doctor_key").dropna().distinct()
    )
    anchors = MaterializedLookup(
        rep_doctor_pairs.groupBy("doctor_key").agg(F.min("rep_key").alias("anchor"))
    )
    edges = anchors.join_to(rep_doctor_pairs, ["doctor_key"], "rep_key").select(
        "rep_key", "anchor"
    )
    components = connected_components(edges)

    # Each doctor belongs to exactly one component, so count them once, under their anchor rep.
    reps = (
        rep_doctor_pairs.selectExpr("rep_key", "0 AS doctors")
        .unionByName(anchors.rows.selectExpr("anchor AS rep_key", "1 AS doctors"))
        .groupBy("rep_key")
        .agg(F.sum("doctors").alias("doctors"))
    )
    members = materialize(
        reps.join(
            components.withColumnRenamed("node", "rep_key"), "rep_key", "left"
        ).withColumn("component", coalesce("component", "rep_key"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("rep_key").alias("group_key"),
        count("*").alias("group_reps"),
        F.sum("doctors").alias("group_doctors"),
    )
    return (
        MaterializedLookup(group_stats)
        .join_to(members, ["component"], "rep_key")
        .drop("component", "doctors")
    )


def territory_adjusted_rep_value(
    spark: SparkSession, source: Source, passes: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Return each rep's average sale value, adjusted for territory effects.

    Fits `revenue = rep value + territory effect` by alternating means, initializing every rep to
    the overall mean. Sales are scanned once. Each iteration reuses cached totals per rep and
    territory, partitioned by rep, so only the territory effects are shuffled or broadcast.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    sales = open_star_schema(spark, source).sales.dropna(
        subset=["rep_key", "territory_key", "revenue"]
    )
    rep_territory_totals = (
        sales.groupBy("rep_key", "territory_key")
        .agg(
            count("*").alias("sales"),
            sum_cents("revenue").cast("double").alias("revenue"),
        )
        .repartition("rep_key")
        .persist()
    )
    try:
        overall_mean = rep_territory_totals.selectExpr(
            "sum(revenue) / sum(sales)"
        ).scalar()
        estimates = rep_territory_totals.withColumn("value", overall_mean)
        for _ in range(passes):
            effects = estimates.groupBy("territory_key").agg(
                expr("sum(revenue - sales * value) / sum(sales) AS effect")
            )
            estimates = rep_territory_totals.join(
                MaterializedLookup(effects).hinted, "territory_key"
            ).selectExpr(
                "*",
                "sum(revenue - sales * effect) OVER (PARTITION BY rep_key)"
                " / sum(sales) OVER (PARTITION BY rep_key) AS value",
            )
        return materialize(
            estimates.groupBy("rep_key").agg(
                F.sum("sales").alias("sale_count"),
                expr("sum(revenue) / sum(sales) AS avg_sale_value"),
                F.max("value").alias("adjusted_sale_value"),
            )
        )
    finally:
        rep_territory_totals.unpersist()
