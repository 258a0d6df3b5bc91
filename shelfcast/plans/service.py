"""Batch request serving and purchase order placement."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfcast.operators.requests import (
    build_responses,
    answers,
    decode_requests,
    filter_rejected_requests,
)
from shelfcast.sources.versioned import Partitioning, VersionedTable


class EndpointResponses(NamedTuple):
    """An endpoint's results. Each distinct request appears in exactly one of the DataFrames."""

    answered: DataFrame
    rejected: DataFrame


def serve_endpoint(
    requests_df: DataFrame, forecasts_df: DataFrame, endpoint: str, location: str
) -> EndpointResponses:
    """Serve one endpoint's requests in a single pass, writing rejections to their own partition."""
    decoded_df = decode_requests(requests_df.filter(col("endpoint") == endpoint))
    partition_expr = when(col("status") == "ok", "answered").otherwise("rejected")
    table = VersionedTable(
        requests_df.sparkSession, location, Partitioning(partition_expr)
    )
    table.replace(build_responses(decoded_df, forecasts_df))
    return EndpointResponses(
        answers(table.read(["answered"]), endpoint),
        filter_rejected_requests(table.read(["rejected"])),
    )


def place_orders(lines_df: DataFrame, location: str, cycle: str) -> DataFrame:
    """Append purchase lines to the ordering system's table, at most once per ordering ``cycle``.

    An order is keyed by cycle and supplier. Returns the lines stored for the cycle. The write is
    idempotent: a rerun returns the first run's lines, even if stock has changed since.
    """
    table = VersionedTable(lines_df.sparkSession, location, Partitioning(col("cycle")))
    placed_cycles = table.version().properties.get("cycles", [])
    if cycle not in placed_cycles:
        table.append(
            lines_df.withColumn("cycle", lit(cycle)), cycles=[*placed_cycles, cycle]
        )
    return table.read([cycle])
