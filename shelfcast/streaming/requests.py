"""Streaming job that serves replenishment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.execution import cached
from shelfcast.operators.joins import asof_join
from shelfcast.operators.requests import build_responses, decode_requests
from shelfcast.operators.uploads import get_valid_uploads
from shelfcast.plans.forecast_store import ForecastStore
from shelfcast.sources.versioned import partition_by_month
from shelfcast.streaming.job import StreamJob

RESPONSE_COLUMNS = (
    "request_id",
    "endpoint",
    "uploaded_at",
    "status",
    "quantity",
    "stock_forecast",
    "sku_list",
)


class RequestService(StreamJob):
    """Answer or reject each request using the latest forecast upload as of its received time.

    The store is read on every micro-batch, so new uploads need no restart. A late-arriving
    request still uses the snapshot that was current at its ``received_at`` timestamp.
    """

    def __init__(
        self, spark: SparkSession, location: str, store: ForecastStore
    ) -> None:
        super().__init__(spark, location)
        self._store = store
        self._replies = self._table("replies", partition_by_month("received_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads = get_valid_uploads(self._store.log())
        with cached(
            asof_join(batch_df, "received_at", uploads, "uploaded_at")
        ) as requests:
            responses = build_responses(
                decode_requests(requests),
                self._store.as_uploaded(requests),
                snapshot=["uploaded_at"],
                spec=self._store.spec,
            )
            output_df = responses.select(*RESPONSE_COLUMNS, "received_at")
            self._replies.append_new(output_df, ["request_id"], "received_at")

    def result(self) -> DataFrame:
        return self._replies.read().select(*RESPONSE_COLUMNS)
