"""Expressions for selecting forecast columns by a per-row horizon and quantile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, inline, lit

from shelfcast.specs import Output


def forecast_label(horizon: Column, quantile: Column) -> Column:
    """Build the label ``pred_{horizon}d_q{percent}``, truncating ``quantile * 100`` for percent."""
    percent = (quantile * 100).try_cast("bigint")
    return concat(
        lit("pred_"), horizon.cast("string"), lit("d_q"), percent.cast("string")
    )


def select_by_label(label_col: str, labels: Sequence[str]) -> Column:
    """Return the value of the column named by ``label_col``, or null if it is not in ``labels``."""
    branches = " ".join(f"WHEN '{label}' THEN {label}" for label in labels)
    return expr(f"CASE {label_col} {branches} END")


def explode_outputs(outputs: Sequence[Output], **sql_templates: str) -> Column:
    """Generate one row per output with ``horizon``, ``quantile`` and a column per SQL template.

    Each template is a SQL expression whose ``{label}``, ``{target}``, ``{quantile}`` and
    ``{percent}`` placeholders are filled from the output's attributes.
    """

    def build_struct_sql(output: Output) -> str:
        params = {
            key: getattr(output, key)
            for key in ("label", "target", "quantile", "percent")
        }
        fields = "".join(
            f", {template.format(**params)} AS {name}"
            for name, template in sql_templates.items()
        )
        return f"struct({output.horizon} AS horizon, {output.quantile}D AS quantile{fields})"

    return inline(expr(f"array({', '.join(map(build_struct_sql, outputs))})"))
