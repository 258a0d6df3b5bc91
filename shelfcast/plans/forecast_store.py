"""Store the forecasts used for replenishment and ingest the uploads that replace them."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, translate

from shelfcast.execution import cached, empty_dataframe
from shelfcast.functions.dates import moment
from shelfcast.operators.forecasts import get_first_per_product
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.uploads import (
    reconcile_with_log,
    validate_uploads,
    get_valid_uploads,
)
from shelfcast.sources.files import scratch_folder
from shelfcast.sources.forecast_csv import (
    forecast_columns,
    parse_forecast_lines,
    open_forecast_table,
)
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.text_lines import FILE_ORDER, line_hash, read_lines
from shelfcast.sources.versioned import Partitioning, VersionedTable
from shelfcast.specs import DEFAULT_SPEC, ModelSpec

_ROW_KEY = ("uploaded_at", *FILE_ORDER)


def upload_time_now() -> str:
    """Return the current UTC timestamp. Request timestamps must also be in UTC."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


class ForecastStore:
    """Stores the rows of every valid upload, plus a log of all uploads that records the active one.

    Rows are written first and the log is committed last. Readers resolve the snapshot through the
    log, so they see either the old or the new one, even if a job fails between the two writes.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, spec: ModelSpec = DEFAULT_SPEC
    ) -> None:
        self.spec = spec
        self._spark = spark
        partitioning = Partitioning(
            translate(col("uploaded_at").cast("string"), " :", "--")
        )
        self._rows = VersionedTable(spark, f"{base_path}/snapshots", partitioning)
        self._log = VersionedTable(spark, f"{base_path}/log")

    def upload(self, source_path: str, uploaded_at: str) -> str | None:
        """Ingest the CSV files at ``source_path`` as one upload and return its error, if any.

        If the path is a published forecast table, its latest version is used.
        """
        (csv_path,) = open_forecast_table(self._spark, source_path).paths() or [
            source_path
        ]
        with scratch_folder(self._spark, "text-lines") as staging_dir:
            lines = read_lines(self._spark, csv_path, staging_dir)
            upload_log = self.ingest(
                lines.withColumn("uploaded_at", moment(uploaded_at))
            )
            same_content = col("content") == lines.agg(bit_xor(line_hash())).scalar()
            same_time = col("uploaded_at") == moment(uploaded_at)
            log_entry = upload_log.filter(same_time & same_content).first()
        return log_entry.error if log_entry else "the upload has no lines"

    def ingest(self, lines: DataFrame) -> DataFrame:
        """Ingest the numbered lines of any number of complete uploads and return the full log.

        The latest valid upload replaces the entire snapshot. Re-ingesting a logged upload is a
        no-op. Different content with an already logged timestamp is rejected and logged separately.
        """
        parsed_lines = parse_forecast_lines(lines, self.spec).drop("line")
        with cached(parsed_lines), cached(
            validate_uploads(parsed_lines).coalesce(1)
        ) as validation_results:
            if not self._log.exists():
                self._store(parsed_lines, validation_results, validation_results)
            elif not (
                new_entries := reconcile_with_log(validation_results, self.log())
            ).isEmpty():
                self._store(
                    parsed_lines, new_entries, self.log().unionByName(new_entries)
                )
        return self.log()

    def _store(
        self, parsed_lines: DataFrame, new_entries: DataFrame, upload_log: DataFrame
    ) -> None:
        """Write accepted uploads, overwriting rows left by a failed attempt, then commit the log."""
        accepted = get_valid_uploads(new_entries)
        rows = lookup_join(
            self._data_rows(parsed_lines), accepted, ["uploaded_at"], "left_semi"
        )
        stale_partitions = (
            self._rows.partitions_of(accepted) if self._rows.exists() else ()
        )
        self._rows.replace_partitions(stale_partitions, rows)
        (active_upload,) = (
            get_valid_uploads(upload_log)
            .agg(F.max("uploaded_at").cast("string"))
            .first()
        )
        self._log.replace(upload_log, in_force=active_upload)

    def log(self) -> DataFrame:
        """Return one row per upload, with its ``success`` flag and, if rejected, its ``error``."""
        if not self._log.exists():
            return validate_uploads(self._nothing_parsed())
        return self._log.read()

    def snapshot(self) -> DataFrame:
        """Return all rows of the active upload, or an empty DataFrame if no upload was valid."""
        active_upload = self._log.version().properties.get("in_force")
        return self._stored(
            [re.sub("[ :]", "-", active_upload)] if active_upload else []
        )

    def current(self) -> DataFrame:
        """Return the active forecasts, deduplicated to one row per product."""
        return get_first_per_product(self.snapshot(), FILE_ORDER, spec=self.spec)

    def as_uploaded(self, uploads: DataFrame) -> DataFrame:
        """Return one row per product and upload, covering every ``uploaded_at`` in ``uploads``."""
        rows = self._stored(self._rows.partitions_of(uploads))
        return get_first_per_product(
            rows, FILE_ORDER, within=["uploaded_at"], spec=self.spec
        )

    def _data_rows(self, parsed_lines: DataFrame) -> DataFrame:
        return parsed_lines.filter(col("line_no") != 1).select(
            *_ROW_KEY, *forecast_columns(self.spec)
        )

    def _stored(self, partitions: Collection[str]) -> DataFrame:
        if not self._rows.exists():
            return self._data_rows(self._nothing_parsed())
        return self._rows.read(partitions)

    def _nothing_parsed(self) -> DataFrame:
        """Return an empty parsed DataFrame, so the service can respond before the first upload."""
        empty_lines = empty_dataframe(self._spark, SCHEMAS["forecast_upload_lines"])
        return parse_forecast_lines(empty_lines, self.spec)
