"""Model persistence: a table of weights, versioned together with its model spec."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import read_at
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import DEFAULT_SPEC, ModelSpec


class SavedModel(NamedTuple):
    """A persisted model. ``weights`` has one row per SKU, horizon and quantile."""

    weights: DataFrame
    spec: ModelSpec


def save_model(
    weights_df: DataFrame, spec: ModelSpec, location: str, source: str | None = None
) -> SavedModel:
    """Save a model as the latest version and return the persisted copy.

    The previous version stays current until the write commits. If it was built from the same
    ``source`` fingerprint, it is reused and ``weights_df`` is never evaluated.
    """
    table = VersionedTable(weights_df.sparkSession, location)
    return SavedModel(
        table.ensure(source, lambda: weights_df, spec=spec.to_dict()), spec
    )


def load_model(
    spark: SparkSession, location: str, version: int | None = None
) -> SavedModel:
    """Load the latest or a given version. Unversioned Parquet weights use the default spec."""
    table = VersionedTable(spark, location)
    snapshot = table.version(version)
    if snapshot.number:
        return SavedModel(
            table.read(version=snapshot),
            ModelSpec.from_dict(snapshot.properties["spec"]),
        )
    if not location.rstrip("/").endswith(".parquet"):
        raise FileNotFoundError(f"no complete model has been saved at {location}")
    return SavedModel(read_at(spark, location, "saved_models"), DEFAULT_SPEC)
