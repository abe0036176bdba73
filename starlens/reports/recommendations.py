"""Next-best-product recommendations using item-based collaborative filtering on co-prescriptions.

A doctor's basket is bounded by the fixed size of the product catalogue, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, sort_array

from starlens.operators.lookups import MaterializedLookup
from starlens.operators.rows import descending, top_n_per_group
from starlens.sources.storage import spill
from starlens.sources.warehouse import Source, open_star_schema

NUM_RECOMMENDATIONS = 3


def next_best_products(
    spark: SparkSession, source: Source, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend up to `count` new products per doctor, by similarity to those they prescribe.

    `score` is the Jaccard similarity of the two products' prescriber sets. A recommendation must be
    among the `count` nearest unprescribed neighbours of the product it is based on, so each basket
    product generates only those candidates rather than the whole catalogue.
    """
    star = open_star_schema(spark, source)
    baskets = spill(
        star.sales.filter("quantity_sold > 0")
        .join(star.products, "product_key", "left_semi")
        .select("doctor_key", "product_key")
        .distinct()
        .groupBy("doctor_key")
        .agg(sort_array(collect_list("product_key")).alias("basket"))
        .join(star.doctors, "doctor_key", "left_semi")
    )
    similarities = MaterializedLookup(_compute_product_similarities(baskets))
    neighbours = similarities.rows.groupBy("own").agg(
        expr(
            "sort_array(collect_list(struct(-score, product_key))).product_key AS nearest"
        )
    )
    basket_items = baskets.select("*", explode("basket").alias("own"))
    unprescribed_sql = (
        f"array_except(slice(nearest, 1, size(basket) + {count:d}), basket)"
    )
    candidates = (
        MaterializedLookup(neighbours)
        .join_to(basket_items, ["own"], "doctor_key")
        .selectExpr(
            "doctor_key",
            "own",
            f"explode(slice({unprescribed_sql}, 1, {count:d})) AS product_key",
        )
    )
    scored_candidates = similarities.join_to(
        candidates, ["own", "product_key"], "doctor_key"
    )
    deduplicated_candidates = (
        scored_candidates.groupBy("doctor_key", "product_key")
        .agg(
            expr(
                "min_by(struct(score, own, shared_doctors), struct(-score, own)) AS best"
            )
        )
        .select("doctor_key", "product_key", "best.*")
    )
    return top_n_per_group(
        deduplicated_candidates,
        descending("score", "product_key"),
        count,
        ["doctor_key"],
    ).selectExpr(
        "doctor_key",
        "position",
        "product_key",
        "score",
        "own AS based_on_product_key",
        "shared_doctors",
    )


def _compute_product_similarities(baskets: DataFrame) -> DataFrame:
    """Compute Jaccard `score` and `shared_doctors` for co-prescribed (`own`, `product_key`) pairs.

    Identical baskets are grouped so that each is exploded only once, and co-occurrence counts are
    aggregated map-side before the shuffle.
    """
    cooccurrences = spill(
        baskets.groupBy("basket")
        .count()
        .withColumn("own", explode("basket"))
        .withColumn("product_key", explode("basket"))
        .groupBy("own", "product_key")
        .agg(F.sum("count").alias("shared_doctors"))
    )
    prescriber_counts = cooccurrences.filter("own = product_key").select(
        "own", "shared_doctors"
    )
    return (
        cooccurrences.filter("own <> product_key")
        .join(prescriber_counts.toDF("own", "own_doctors"), "own")
        .join(prescriber_counts.toDF("product_key", "other_doctors"), "product_key")
        .selectExpr(
            *cooccurrences.columns,
            "shared_doctors / (own_doctors + other_doctors - shared_doctors) AS score",
        )
    )
