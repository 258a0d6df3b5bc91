"""The forecast CSV format, published by scoring and ingested by the replenishment service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, isnull, lit, regexp_count, when

from shelfcast.functions.dates import parse_iso_date
from shelfcast.functions.numbers import parse_integer, parse_number
from shelfcast.sources.text_lines import line_hash
from shelfcast.sources.versioned import FileFormat, VersionedTable
from shelfcast.specs import DEFAULT_SPEC, ModelSpec

FORECAST_CSV = FileFormat(
    "csv",
    write_options={"header": True},
    read_options={"header": True, "enforceSchema": False, "mode": "FAILFAST"},
)


def forecast_columns(spec: ModelSpec = DEFAULT_SPEC) -> tuple[str, ...]:
    """Return the CSV column names: SKU, day, then the forecasts by quantile and horizon."""
    return ("sku_id", "day", *spec.labels)


def open_forecast_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the table of published forecasts. Its data files can be uploaded unmodified."""
    return VersionedTable(spark, location, file_format=FORECAST_CSV)


def parse_forecast_lines(
    lines_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Parse numbered lines into typed columns, setting ``problem`` on malformed lines.

    Fields are matched by position, regardless of the header. Values are not unquoted or trimmed.
    """
    column_names = forecast_columns(spec)
    schema = ", ".join(f"{name} string" for name in column_names)
    has_all_fields = regexp_count("line", lit(",")) == len(column_names) - 1
    fields = from_csv("line", schema, {"quote": ""})
    split_df = lines_df.withColumn("text", when(has_all_fields, fields))
    typed_df = split_df.withColumns(
        {
            "sku_id": parse_integer(col("text.sku_id")),
            "day": parse_iso_date(col("text.day")),
            **{label: parse_number(col("text")[label]) for label in spec.labels},
        }
    )
    return typed_df.withColumns(
        {"problem": _validation_error(spec), "line_hash": line_hash()}
    ).drop("text")


def _validation_error(spec: ModelSpec) -> Column:
    is_invalid_header = col("line") != ",".join(forecast_columns(spec))
    error = (
        when(col("line_no") == 1, when(is_invalid_header, "wrong header"))
        .when(isnull("text"), "wrong number of fields")
        .when(isnull("sku_id"), "sku_id is not an integer")
        .when(isnull("day"), "day is not a date")
    )
    for label in spec.labels:
        is_unparseable = isnull(label) & col("text")[label].isNotNull()
        error = error.when(is_unparseable, f"{label} is not a number")
    return error
