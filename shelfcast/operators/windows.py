"""Rolling statistics and sums over a panel with one row per product and day.

Window frames are row-based, so they correspond to days only on a gap-free calendar. A result is
null unless every row in its frame exists and is non-null. All windows share one sort by product
and day.

Expressions are built as SQL strings: a model has dozens, and building each from Column objects
would take hundreds of calls into the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from shelfcast.specs import Feature, WindowSum

_PRODUCT_WINDOW_SPEC = "PARTITION BY sku_id ORDER BY day"
_CUMULATIVE_WINDOW = f"OVER ({_PRODUCT_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"


def _over_clause(start: int, end: int) -> str:
    lower, upper = (
        f"{-n} PRECEDING" if n < 0 else f"{n} FOLLOWING" for n in (start, end)
    )
    return f"OVER ({_PRODUCT_WINDOW_SPEC} ROWS BETWEEN {lower} AND {upper})"


def _at(expression: str, offset: int) -> str:
    return (
        f"lead({expression}, {offset}) OVER ({_PRODUCT_WINDOW_SPEC})"
        if offset
        else f"({expression})"
    )


class _RollingColumn(NamedTuple):
    """SQL builder for rolling aggregates of one column, based on its cumulative count and sum.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same
    for any frame length, but is exact only for integral types (indicated by ``whole``).
    """

    name: str
    whole: bool

    @property
    def value(self) -> str:
        return f"`{self.name}`" if self.whole else f"nanvl(double(`{self.name}`), NULL)"

    def working(self, suffix: str) -> str:
        return f"`_{self.name}_{suffix}`"

    def running_columns(self) -> list[str]:
        return [
            f"{agg}({self.value}) {_CUMULATIVE_WINDOW} AS {self.working(agg)}"
            for agg in ("count", "sum")
        ]

    def is_complete(self, start: int, end: int) -> str:
        running_count = self.working("count")
        count_before_frame = _at(
            f"{running_count} - int({self.value} IS NOT NULL)", start
        )
        return f"{_at(running_count, end)} - {count_before_frame} = {end - start + 1}"

    def sum(self, start: int, end: int) -> str:
        if self.whole:
            running_sum = self.working("sum")
            frame_sum = f"{_at(running_sum, end)} - {_at(f'{running_sum} - {self.value}', start)}"
        else:
            frame_sum = f"sum({self.value}) {_over_clause(start, end)}"
        return f"if({self.is_complete(start, end)}, double({frame_sum}), NULL)"


def add_windows(
    panel: DataFrame,
    features: Sequence[Feature] = (),
    targets: Sequence[WindowSum] = (),
    trailing: Sequence[WindowSum] = (),
) -> DataFrame:
    """Add rolling ``features``, forward-looking ``targets`` and ``trailing`` sums.

    Features include the current day; targets and trailing sums exclude it. An existing column with
    the same name as an output is replaced.
    """
    rolling_cols = {
        name: _RollingColumn(
            name, isinstance(panel.schema[name].dataType, IntegralType)
        )
        for name in (spec.column for spec in (*features, *targets, *trailing))
    }
    output_exprs = {}
    for feature in features:
        source = rolling_cols[feature.column]
        start = 1 - feature.days
        if feature.statistic == "avg":
            output_exprs[feature.name] = f"{source.sum(start, 0)} / {feature.days}"
        else:
            output_exprs[feature.name] = (
                f"if({source.is_complete(start, 0)}, `_raw_{feature.name}`, NULL)"
            )
    output_exprs.update(
        {spec.name: rolling_cols[spec.column].sum(1, spec.days) for spec in targets}
    )
    output_exprs.update(
        {spec.name: rolling_cols[spec.column].sum(-spec.days, -1) for spec in trailing}
    )

    quantiles = [feature for feature in features if feature.statistic == "quantile"]
    return _add_intermediate_columns(panel, rolling_cols, quantiles).selectExpr(
        *(f"`{name}`" for name in panel.columns if name not in output_exprs),
        *(f"{expr} AS `{name}`" for name, expr in output_exprs.items()),
    )


def _add_intermediate_columns(
    panel: DataFrame,
    rolling_cols: dict[str, _RollingColumn],
    quantiles: Sequence[Feature],
) -> DataFrame:
    """Add the cumulative columns and raw quantiles, without checking that frames are complete.

    Each column's longest frame is collected once, and each frame length is sorted once for all of
    its quantile levels. This is several times faster than one ``percentile`` window per feature.
    """
    collect_exprs = {}
    sort_exprs = {}
    quantile_exprs = []
    for feature in sorted(quantiles, key=lambda feature: -feature.days):
        source, days = rolling_cols[feature.column], feature.days
        recent_col = source.working("recent")
        sorted_col = source.working(f"sorted_{days}")
        collect_exprs.setdefault(
            recent_col,
            f"collect_list({source.value}) {_over_clause(1 - days, 0)} AS {recent_col}",
        )
        sort_exprs.setdefault(
            sorted_col,
            f"sort_array(slice({recent_col}, -{days}, {days})) AS {sorted_col}",
        )
        percentile_sql = percentile_of_sorted(sorted_col, days, feature.level)
        quantile_exprs.append(f"{percentile_sql} AS `_raw_{feature.name}`")
    cumulative_exprs = [
        expr for source in rolling_cols.values() for expr in source.running_columns()
    ]
    return (
        panel.selectExpr("*", *cumulative_exprs, *collect_exprs.values())
        .selectExpr("*", *sort_exprs.values())
        .selectExpr("*", *quantile_exprs)
    )


def percentile_of_sorted(sorted_array: str, size: int, level: float) -> str:
    """Return SQL for the linearly interpolated percentile of a sorted array of expected ``size``.

    The expression is never null. Callers check that the frame is complete, so a downstream filter
    on the result only has to evaluate that check, not the sort.
    """
    position = (size - 1) * level / 100
    lower_index = math.floor(position)
    expr = f"double(get({sorted_array}, {lower_index}))"
    if position > lower_index:
        expr = f"{expr} + (get({sorted_array}, {lower_index + 1}) - {expr}) * {position - lower_index}D"
    return f"coalesce({expr}, 0)"
