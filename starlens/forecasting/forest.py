"""Random forest training, scoring and persistence, including feature metadata."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, least, lit

from starlens.forecasting.features import FeatureSpace
from starlens.session import create_local_df
from starlens.sources.storage import materialize
from starlens.sources.tables import Versions

# Each task shuffles one histogram per active tree node, regardless of its row count. Using
# sqrt(row count / TASK_BALANCE_ROWS) partitions balances that overhead against the scan cost.
TASK_BALANCE_ROWS = 400

# Per-task memory limit for histograms. Nodes that do not fit are processed in another pass.
HISTOGRAM_MEGABYTES = 64

IMPORTANCE_SCHEMA = "feature string, importance double, position int"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each split considers all features, with up to `max_bins` bins."""

    trees: int = 100
    max_depth: int = 10
    seed: int = 42
    max_bins: int = 32


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its metadata. `mean_label` is the baseline prediction."""

    trees: RandomForestRegressionModel
    features: FeatureSpace
    settings: ForestSettings
    train_rows: int
    mean_label: float
    label_range: list[float]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a DataFrame that contains the model's input columns."""
        feature_vector = array_to_vector(self.features.values())
        scored_df = self.trees.transform(df.withColumn("_x", feature_vector))
        # Clamp to the training label range, which a mean can leave only through rounding error.
        min_label, max_label = map(lit, self.label_range)
        prediction = least(greatest("_predicted", min_label), max_label)
        return scored_df.withColumn(output_col, prediction).drop("_x", "_predicted")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return impurity-based feature importances in descending order."""
        scores = zip(
            self.features.names, self.trees.featureImportances.toArray(), strict=True
        )
        ranked = sorted(scores, key=lambda item: (-item[1], item[0]))
        return create_local_df(
            spark,
            ((name, score, rank) for rank, (name, score) in enumerate(ranked, start=1)),
            IMPORTANCE_SCHEMA,
        )

    def save(self, spark: SparkSession, location: str, **artifacts: DataFrame) -> None:
        """Save the model with its feature order and levels, replacing any previous version.

        Each DataFrame in `artifacts` is written alongside the model as Parquet under its name.
        """
        metadata = {
            "features": asdict(self.features),
            "settings": asdict(self.settings),
            "train_rows": self.train_rows,
            "mean_label": self.mean_label,
            "label_range": self.label_range,
        }
        versions = Versions(spark, location)
        with versions.new() as version_dir:
            self.trees.save(f"{version_dir}/trees")
            versions.storage.write_text(
                f"{version_dir}/model.json", json.dumps(metadata)
            )
            for name, df in artifacts.items():
                df.write.parquet(f"{version_dir}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Forest:
        version_dir = Versions(spark, location).current()
        metadata = json.loads(
            spark.read.text(f"{version_dir}/model.json").first().value
        )
        return cls(
            RandomForestRegressionModel.load(f"{version_dir}/trees"),
            FeatureSpace(**metadata.pop("features")),
            ForestSettings(**metadata.pop("settings")),
            **metadata,
        )


def fit_forest(
    df: DataFrame,
    features: FeatureSpace,
    label_col: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Forest | None:
    """Fit a random forest regressor, or return None if `df` is empty.

    MLlib's sampling depends on partitioning and row order. Repartitioning and sorting by the label
    and features makes training reproducible on any cluster.
    """
    stats_df = df.agg(count("*"), avg(label_col), F.min(label_col), F.max(label_col))
    train_rows, mean_label, *label_range = stats_df.first()
    if train_rows == 0:
        return None
    train_df = materialize(
        df.select(label_col, features.values().alias("_x"))
        .repartition(
            max(2, math.isqrt(train_rows // TASK_BALANCE_ROWS)), label_col, "_x"
        )
        .sortWithinPartitions(label_col, "_x")
        .withColumn("_x", array_to_vector("_x"))
    )
    regressor = RandomForestRegressor(
        featuresCol="_x",
        labelCol=label_col,
        predictionCol="_predicted",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        featureSubsetStrategy="all",
        maxMemoryInMB=HISTOGRAM_MEGABYTES,
    )
    return Forest(
        regressor.fit(train_df), features, settings, train_rows, mean_label, label_range
    )
