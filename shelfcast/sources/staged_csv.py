"""Read and write sales and feature files as CSV that round-trips losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count

from shelfcast.sources.versioned import FileFormat, VersionedTable
from shelfcast.specs import DEFAULT_SPEC, ModelSpec

SALES_SCHEMA = "day date, sku_id bigint, sku string, price double, qty bigint"
LARGE_FILE_BYTES = 512 << 20

# SKU names may contain newlines, which make a file unsplittable; the row limit keeps files small.
# Reading with a nullValue that never occurs distinguishes a quoted empty name from null.
STAGED_CSV = FileFormat(
    "csv",
    write_options={
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 1_000_000,
    },
    read_options={
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
)

# A SKU's daily rows repeat its name, its price and most other values, so even the fastest gzip
# level compresses them well.
GZIPPED_CSV = replace(
    STAGED_CSV,
    write_options={
        **STAGED_CSV.write_options,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    },
)


def features_schema(spec: ModelSpec = DEFAULT_SPEC) -> str:
    """Return the DDL schema of the sales columns followed by the features and targets."""
    derived_fields = (
        f"`{column.name}` double" for column in (*spec.features, *spec.targets)
    )
    return ", ".join([SALES_SCHEMA, *derived_fields])


def write_staged(
    rows: DataFrame, location: str, file_format: FileFormat = STAGED_CSV
) -> list[str]:
    """Overwrite the CSV table at ``location`` and return its data directories."""
    table = VersionedTable(rows.sparkSession, location, file_format=file_format)
    table.replace(rows)
    return table.paths()


def read_staged(
    spark: SparkSession, paths: str | Sequence[str], schema: str
) -> DataFrame:
    """Read CSV files, failing on any header or value that does not match ``schema``.

    Large uncompressed files are split across tasks, unless any of them has a multiline value.
    """

    def read_csv(**options: object) -> DataFrame:
        return spark.read.load(
            paths, "csv", schema, **{**STAGED_CSV.read_options, **options}
        )

    is_large = col("_metadata.file_size") > LARGE_FILE_BYTES
    large_file_lines_df = spark.read.text(paths).filter(is_large)
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    if (
        large_file_lines_df.isEmpty()
        or not large_file_lines_df.filter(has_unbalanced_quotes).isEmpty()
    ):
        return read_csv()
    return (
        read_csv().filter(~is_large).union(read_csv(multiLine=False).filter(is_large))
    )
