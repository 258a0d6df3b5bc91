"""Tests that an upload replaces the forecast snapshot atomically."""

from datetime import date

from shelfcast.operators.uploads import TIMESTAMP_CONFLICT_ERROR
from shelfcast.plans.forecast_store import ForecastStore
from shelfcast.sources.forecast_csv import parse_forecast_lines
from shelfcast.sources.tables import TEXT_LINES_SCHEMA
from shelfcast.specs import ModelSpec
from tests.support import rows_of, stopping_before_commit

TWO_QUANTILE_SPEC = ModelSpec(horizons=[7], quantiles=[0.1, 0.9])
HEADER = "sku_id,day,pred_7d_q10,pred_7d_q90"

# Synthetic CSV lines, some deliberately malformed. Maps (line_no, line) to the expected error.
LINE_VALIDATION_CASES = {
    (1, HEADER): None,
    (1, f"{HEADER} "): "wrong header",
    (1, "1,2024-01-01,1,2"): "wrong header",
    (2, "1,2024-01-01,-1.5,1.0E-5"): None,
    (2, "1,2024-02-29,,"): None,
    (2, ""): "wrong number of fields",
    (2, "1,2024-01-01,1"): "wrong number of fields",
    (2, '1,2024-01-01,"1,5",2'): "wrong number of fields",
    (2, HEADER): "sku_id is not an integer",
    (2, ",,,"): "sku_id is not an integer",
    (2, '"1",2024-01-01,1,2'): "sku_id is not an integer",
    (2, "1,2023-02-29,1,2"): "day is not a date",
    (2, "1,2024-1-1,1,2"): "day is not a date",
    (2, "1,2024-01-01,NaN,2"): "pred_7d_q10 is not a number",
    (2, '1,2024-01-01,"",2'): "pred_7d_q10 is not a number",
    (2, "1,2024-01-01,1,2 "): "pred_7d_q90 is not a number",
    (2, "1,2024-01-01,1,2\r"): "pred_7d_q90 is not a number",
}


def test_validates_lines_strictly(spark):
    lines = spark.createDataFrame(
        [("f", *line) for line in LINE_VALIDATION_CASES], TEXT_LINES_SCHEMA
    )
    parsed = parse_forecast_lines(lines, TWO_QUANTILE_SPEC).collect()
    assert {
        (row.line_no, row.line): row.problem for row in parsed
    } == LINE_VALIDATION_CASES


def test_only_complete_valid_and_newer_upload_replaces_snapshot(spark, tmp_path, home):
    store = ForecastStore(spark, home, TWO_QUANTILE_SPEC)

    def upload(hour, **files):
        upload_dir = tmp_path / str(hour)
        upload_dir.mkdir(exist_ok=True)
        for name, line in files.items():
            (upload_dir / f"{name}.csv").write_text(f"{HEADER}\n{line}\n")
        return store.upload(str(upload_dir), f"2024-01-01 {hour}:00:00")

    def get_current_forecasts():
        return rows_of(store.current(), "sku_id", "pred_7d_q10")

    assert get_current_forecasts() == []
    assert (
        upload(10, b="1,2024-01-01,2,2", a="1,2024-01-01,1,1", c="2,2024-01-01,,")
        is None
    )
    assert get_current_forecasts() == [(1, 1.0), (2, None)]

    error = upload(11, a="3,2024-01-01,1,1", b="3,2024-01-01,1,many")
    assert error == "b.csv, line 2: pred_7d_q90 is not a number"
    with stopping_before_commit("log"):
        upload(13, a="4,2024-01-01,4,4")
    assert get_current_forecasts() == [(1, 1.0), (2, None)]

    assert upload(13, a="4,2024-01-01,4,4") is None
    assert upload(12, a="5,2024-01-01,5,5") is None
    (snapshot_row,) = store.snapshot().collect()
    assert snapshot_row[1:] == ("a.csv", 2, 4, date(2024, 1, 1), 4, 4)
    assert [row.success for row in store.log().orderBy("uploaded_at").collect()] == [
        1,
        0,
        1,
        1,
    ]


def test_upload_is_idempotent_and_rejects_timestamp_conflicts(spark, tmp_path, home):
    store = ForecastStore(spark, home, TWO_QUANTILE_SPEC)
    csv_path = tmp_path / "forecasts.csv"

    def upload(*lines):
        csv_path.write_text("\n".join(lines))
        return store.upload(str(csv_path), "2024-01-01 10:00:00.5")

    with stopping_before_commit("log"):
        upload(HEADER, "7,2024-01-01,7,7", "8,2024-01-01,8,8")
    assert [upload(HEADER, "1,2024-01-01,1,1") for _ in range(2)] == [None, None]
    assert [upload("garbage"), upload(HEADER, "2,2024-01-01,2,2")] == [
        TIMESTAMP_CONFLICT_ERROR
    ] * 2
    assert rows_of(store.current(), "sku_id", "pred_7d_q10") == [(1, 1.0)]
    assert rows_of(store.log(), "success") == [(0,), (0,), (1,)]
