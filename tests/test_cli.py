"""End-to-end CLI tests, from loading CSV files to reporting findings."""

import pytest

from starlens.cli import main
from tests.comparing import assert_rows_equal
from tests.deliveries import DIMENSION_CSVS, make_sales_csv, write_delivery


def test_load_query_and_export(spark, tmp_path, capsys):
    warehouse = f"{tmp_path}/warehouse"
    valid_dir = write_delivery(
        tmp_path / "good", **DIMENSION_CSVS, fact_sales=make_sales_csv((1, 1234.5))
    )
    invalid_dir = write_delivery(
        tmp_path / "bad", fact_sales=make_sales_csv((2, 1), (2, 1))
    )
    assert [
        main(["load", folder, warehouse]) for folder in (valid_dir, invalid_dir)
    ] == [0, 1]
    assert "repeated sale_id" in capsys.readouterr().out

    main(["sql", warehouse, "SELECT total_revenue FROM vw_product_performance"])
    assert "1234.5" in capsys.readouterr().out
    main(["findings", warehouse])
    assert "Widen the prescriber base of Salve." in capsys.readouterr().out

    options = ["--as-of", "2024-01-15", "--output", f"{tmp_path}/idle"]
    main(["run", "idle_listings", warehouse, *options])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/idle/v1"), [(1, 1, 10)])

    main(["run", "doctor_insights", warehouse, *options])
    assert (
        spark.read.parquet(f"{tmp_path}/idle/v2").first().days_since_last_prescription
        == 10
    )
    with pytest.raises(SystemExit, match="takes no --as-of"):
        main(["run", "rep_performance", warehouse, *options])

    main(["export", warehouse, f"{tmp_path}/export"])
    assert main(["load", f"{tmp_path}/export/v1", f"{tmp_path}/copy"]) == 0
    assert "fact_sales: loaded, 1 read, 1 inserted" in capsys.readouterr().out


def test_train_then_score(spark, awkward, tmp_path, capsys):
    main(["train", awkward, f"{tmp_path}/model", "--trees", "3", "--max-depth", "2"])
    main(["run", "lag_features", awkward, "--output", f"{tmp_path}/rows"])
    main(["score", f"{tmp_path}/model", f"{tmp_path}/rows/v1"])
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("baseline_rmse", "importance", "predicted_revenue")
    )
    test_row_count = (
        spark.read.parquet(f"{tmp_path}/model/v1/metrics").first().test_rows
    )
    assert (
        spark.read.parquet(f"{tmp_path}/model/v1/test_predictions").count()
        == test_row_count
    )


def test_lists_jobs_and_rejects_unknown_job_names(capsys):
    main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert {"rep_performance", "check_not_null", "stream_fact_load"} <= set(job_names)
    assert "run_sql" not in job_names
    with pytest.raises(SystemExit, match="starlens list"):
        main(["run", "no_such_report", "anywhere"])
