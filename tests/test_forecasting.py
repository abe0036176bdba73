"""Tests for the forecasting and clustering models, including evaluation on held-out data."""

import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starlens.forecasting import outlook, prescribers, revenue_model
from starlens.forecasting.features import FeatureSpace
from starlens.forecasting.forest import Forest, ForestSettings, fit_forest
from starlens.forecasting.metrics import error_metrics
from starlens.forecasting.outlook_sql import MONTHLY_SERIES_SQL
from starlens.forecasting.segments import KEYS
from starlens.forecasting.segments_sql import LAG_FEATURES_SQL, ORDERED_SPLIT_SQL
from starlens.session import create_local_df
from tests.comparing import assert_rows_equal, sql_rows
from tests.snapshots import records, sales

MODELS = [
    revenue_model.train_forecaster,
    revenue_model.predict_revenue,
    revenue_model.feature_importance,
    revenue_model.chronological_holdout,
    outlook.next_quarter_forecast,
    outlook.rolling_backtest,
    outlook.forest_tuning,
    prescribers.doctor_segments,
]

# Monthly revenue per (region, category) in the `planted` fixture.
REVENUE_LEVELS = {
    ("East", "Gel"): 100,
    ("East", "Pill"): 900,
    ("West", "Gel"): 300,
    ("West", "Pill"): 700,
}


@pytest.fixture
def planted(make_snapshot):
    """Build a synthetic snapshot with 20 months of constant revenue and marketing spend at 10% of it.

    Also includes a few sales with null or unmatched foreign keys.
    """
    months = [datetime.date(2024 + n // 12, n % 12 + 1, 9) for n in range(20)]
    dimension_keys = {"East": 1, "West": 2, "Gel": 1, "Pill": 2}
    valid_sales = [
        (
            n,
            dimension_keys[region],
            dimension_keys[category],
            1,
            1,
            1,
            0,
            revenue,
            revenue // 10,
        )
        for n in range(len(months))
        for (region, category), revenue in REVENUE_LEVELS.items()
    ]
    unmatched_sales = [
        (None, 1, 1, 1, 1, 1, 0, 5000, 1),
        (3, 99, 1, 1, 1, 1, 0, -70, 1),
        (None,) * 9,
    ]
    return make_snapshot(
        dim_date=records(
            "date_key date year quarter month",
            *(
                (n, day, day.year, (day.month + 2) // 3, day.month)
                for n, day in enumerate(months)
            ),
        ),
        dim_territory=records(
            "territory_key region market_potential",
            (1, "East", "High"),
            (2, "West", "High"),
        ),
        dim_product=records("product_key category", (1, "Gel"), (2, "Pill")),
        dim_sales_rep=records("rep_key performance_tier", (1, "Gold")),
        fact_sales=sales(
            "date_key territory_key product_key rep_key doctor_key quantity_sold discount_percent "
            "revenue marketing_spend",
            *valid_sales,
            *unmatched_sales,
        ),
    )


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_cases_and_empty_input(spark, awkward, empty, model):
    edge_case_df = model(spark, awkward)
    empty_df = model(spark, empty)
    assert edge_case_df.dtypes == empty_df.dtypes
    rows = edge_case_df.collect()
    assert rows and all(None not in tuple(row) for row in rows)
    assert empty_df.count() == 0


def test_saved_model_predicts_synthetic_revenue_on_holdout(spark, planted):
    predictions = revenue_model.predict_revenue(spark, planted).collect()
    assert (len(predictions), sum(row.split == "test" for row in predictions)) == (
        76,
        16,
    )
    assert all(
        row.predicted_revenue == pytest.approx(row.actual_revenue)
        for row in predictions
    )


def test_forecast_of_constant_revenue_stays_constant(spark, planted, tmp_path):
    assert_rows_equal(
        outlook.next_quarter_forecast(spark, planted, str(tmp_path)),
        [
            (*series_key, horizon, datetime.date(2025, 8 + horizon, 1), float(revenue))
            for series_key, revenue in REVENUE_LEVELS.items()
            for horizon in (1, 2, 3)
        ],
    )


def test_tuning_selects_and_saves_smallest_forest_on_tie(spark, planted, tmp_path):
    trials_df = outlook.forest_tuning(spark, planted, str(tmp_path))
    assert_rows_equal(
        trials_df.filter("chosen").select("tree_count", "max_depth", "rmse"),
        [(20, 5, 0.0)],
    )
    assert Forest.load(spark, str(tmp_path)).settings == ForestSettings(20, 5)


def test_error_metrics(spark):
    rows = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 5),
        ("flat", 4, 4),
        ("off", 4, 4),
        ("off", 4, 6),
    ]
    df = create_local_df(spark, rows, "g string, y double, p double")
    assert_rows_equal(
        df.groupBy("g").agg(*error_metrics("y", "p")),
        [
            ("a", 2 / 3, (4 / 3) ** 0.5, -1.0),
            ("flat", 0.0, 0.0, 1.0),
            ("off", 1.0, 2**0.5, 0.0),
        ],
    )


def test_unseen_category_is_one_hot_encoded_as_all_zeros(spark):
    train_df = create_local_df(spark, [("b",), ("A b",), (None,)], "kind string")
    features = FeatureSpace.learn(train_df, [], ["kind"])
    assert features.names == ["kind_A b", "kind_b"]
    test_df = create_local_df(spark, [("b",), ("B",), (None,)], "kind string")
    assert_rows_equal(
        test_df.select("kind", features.indicators()),
        [("b", [0, 1]), ("B", [0, 0]), (None, [0, 0])],
    )


def test_forest_is_unchanged_by_repartitioning_and_save_load(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id", "id % 17 AS x", "1 AS flat", "if(id % 2 = 0, 'é \"1\"', 'b') AS kind"
    )
    df = df.withColumn("y", expr("double(x * x + if(kind = 'b', 40, 0) + id % 3)"))
    features = FeatureSpace.learn(df, ["x", "flat"], ["kind"])
    forest_settings = ForestSettings(5, 4)
    model = fit_forest(df, features, "y", forest_settings)
    expected = model.predict(df).collect()

    assert_rows_equal(
        fit_forest(df.repartition(3), features, "y", forest_settings).predict(df),
        expected,
    )
    model.save(spark, str(tmp_path))
    loaded_model = Forest.load(spark, str(tmp_path))
    assert (loaded_model.features, loaded_model.settings) == (features, forest_settings)
    assert_rows_equal(
        loaded_model.predict(df.filter("id = 7")),
        [row for row in expected if row.id == 7],
    )
    importances = model.importances(spark).collect()
    assert (importances[0].feature, tuple(importances[-1])) == ("x", ("flat", 0.0, 4))


def test_revenue_model_beats_mean_baseline_on_held_out_regions(spark, sample):
    training = revenue_model.train(spark, sample)
    split_rows = sql_rows(sample, ORDERED_SPLIT_SQL)
    train_labels = [row[7] for row in split_rows if row[-1] == "train"]
    test_labels = {row[:7]: row[7] for row in split_rows if row[-1] == "test"}
    predictions = training.test_predictions().select(*KEYS, "prediction").collect()
    metrics = training.metrics().first()

    assert (metrics.train_rows, metrics.test_rows) == (
        len(train_labels),
        len(test_labels),
    )
    assert all(
        min(train_labels) <= row.prediction <= max(train_labels) for row in predictions
    )
    baseline_rmse = root_mean_square(
        np.array(list(test_labels.values())) - np.mean(train_labels)
    )
    model_rmse = root_mean_square(
        [test_labels[row[:7]] - row.prediction for row in predictions]
    )
    assert (metrics.baseline_rmse, metrics.rmse) == pytest.approx(
        (baseline_rmse, model_rmse)
    )
    assert metrics.mae <= metrics.rmse < metrics.baseline_rmse

    importances = training.importances().collect()
    assert len(importances) == metrics.feature_count
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert "total_marketing" in [row.feature for row in importances[:3]]


def test_revenue_model_beats_mean_baseline_on_chronological_holdout(spark, sample):
    rows = sql_rows(sample, f"FROM ({LAG_FEATURES_SQL}) ORDER BY ALL")
    holdout_rows = rows[len(rows) * 4 // 5 :]
    regions = revenue_model.chronological_holdout(spark, sample).collect()
    for region in regions:
        labels = [row[8] for row in holdout_rows if row[3] == region.region]
        assert region.test_rows == len(labels)
        assert region.actual_revenue == pytest.approx(sum(labels))
    assert sum(region.test_rows for region in regions) == len(holdout_rows)
    assert sum(r.test_rows * (r.rmse**2 - r.baseline_rmse**2) for r in regions) < 0


def test_next_quarter_forecast_is_close_to_last_quarter(spark, sample):
    history = sql_rows(sample, MONTHLY_SERIES_SQL)
    last_months = sorted({row[2] for row in history})[-3:]
    last_quarter_revenues = [row[3] for row in history if row[2] in last_months]
    forecast = outlook.next_quarter_forecast(spark, sample).collect()

    assert (
        len({row[:3] for row in forecast})
        == len(forecast)
        == len(last_quarter_revenues)
    )
    for row in forecast:
        target_date = last_months[-1] + datetime.timedelta(days=31 * row.horizon)
        assert row.month_start == target_date.replace(day=1)
    forecast_total = sum(row.forecast_revenue for row in forecast)
    assert forecast_total == pytest.approx(sum(last_quarter_revenues), rel=0.3)


def test_backtest_trains_only_on_past_data_and_beats_mean_baseline(spark, sample):
    history = sql_rows(sample, MONTHLY_SERIES_SQL)
    months = sorted({row[2] for row in history})
    folds = sorted(outlook.rolling_backtest(spark, sample).collect())
    assert [fold.test_start for fold in folds] == months[-12::3]
    for fold in folds:
        train_labels = [row[3] for row in history if row[2] < fold.test_start]
        test_rows = [
            row
            for row in history
            if row[2] in months[months.index(fold.test_start) :][:3]
        ]
        assert (fold.train_rows, fold.test_rows) == (len(train_labels), len(test_rows))
        train_mean = np.mean(train_labels)
        assert fold.mean_rmse == pytest.approx(
            root_mean_square([r[3] - train_mean for r in test_rows])
        )
        assert fold.naive_rmse == pytest.approx(
            root_mean_square([r[3] - r[4] for r in test_rows])
        )
    assert sum(fold.rmse < fold.mean_rmse for fold in folds) >= 3


def test_tuning_selects_lowest_validation_rmse(spark, sample):
    trials = outlook.forest_tuning(spark, sample).collect()
    assert sorted(row[:2] for row in trials) == [(20, 5), (20, 10), (100, 5), (100, 10)]
    [best_trial] = [row for row in trials if row.chosen]
    assert best_trial.rmse == min(row.rmse for row in trials) < best_trial.baseline_rmse
    history = sql_rows(sample, MONTHLY_SERIES_SQL)
    assert best_trial.validation_rows == 6 * len({row[:2] for row in history})
    assert best_trial.train_rows + best_trial.validation_rows == len(history)


def test_doctor_segments_have_low_within_cluster_variance(spark, sample):
    segmentation = prescribers.segment_doctors(spark, sample)
    features_sql = """SELECT doctor_key, count(*), count(DISTINCT product_key),
                       max(max(date)) OVER () - max(date)
                FROM fact_sales NATURAL JOIN dim_date WHERE doctor_key NOTNULL GROUP BY 1"""
    assert_rows_equal(
        segmentation.doctors.drop("point", "segment"), sql_rows(sample, features_sql)
    )

    doctors = sorted(segmentation.doctors.collect())
    log_features = np.log1p([row[1:4] for row in doctors])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in doctors])
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4, 5]

    centroids = np.array([points[segments == n].mean(axis=0) for n in range(1, 6)])
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == segments) >= 0.95
    assert (
        np.square(points - centroids[segments - 1]).sum()
        <= 0.35 * np.square(points).sum()
    )
    assert_rows_equal(
        segmentation.profiles(),
        [(n, (segments == n).sum(), list(centroids[n - 1])) for n in range(1, 6)],
    )


def test_identical_doctors_form_single_segment(spark, make_snapshot):
    snapshot = make_snapshot(
        dim_date=records("date_key date", (1, datetime.date(2024, 1, 1))),
        fact_sales=sales("doctor_key date_key", (4, 1), (9, 1)),
    )
    assert_rows_equal(
        prescribers.doctor_segments(spark, snapshot), [(4, 1, 0, 0, 1), (9, 1, 0, 0, 1)]
    )


def test_doctor_segments_recover_synthetic_clusters(spark, make_snapshot):
    sale_counts = {doctor: 4 ** (doctor % 3) for doctor in range(9)}
    sale_rows = [
        (doctor, 1) for doctor, count in sale_counts.items() for _ in range(count)
    ]
    snapshot = make_snapshot(
        dim_date=records("date_key date", (1, datetime.date(2024, 1, 1))),
        fact_sales=sales("doctor_key date_key", *sale_rows, (None, 1), (0, None)),
    )
    assert_rows_equal(
        prescribers.doctor_segments(spark, snapshot).select(
            "doctor_key", "sale_count", "segment"
        ),
        [(doctor, count, doctor % 3 + 1) for doctor, count in sale_counts.items()],
    )
