"""Specifications for rolling features, targets and the horizon-by-quantile forecast grid."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, astuple, dataclass

HORIZONS = (7, 14, 21)
QUANTILES = (0.1, 0.5, 0.9)
STATISTICS = ("avg", "quantile")
TEST_DAYS = 30

# Daily per-SKU measures available for window aggregation. Revenue is qty times price.
SALES_COLUMNS = ("qty", "price", "revenue")


def _validate_days(name: str, days: int) -> None:
    if not isinstance(days, int) or days < 1:
        raise ValueError(f"{name}: days must be a positive integer, not {days!r}")


@dataclass(frozen=True)
class Feature:
    """A rolling statistic of ``column`` over a SKU's last ``days`` days, including the current day.

    ``level`` is the percentile, from 0 to 100, used when ``statistic`` is ``"quantile"``.
    """

    name: str
    column: str
    days: int
    statistic: str
    level: float | None = None

    def __post_init__(self) -> None:
        _validate_days(self.name, self.days)
        if self.statistic not in STATISTICS:
            raise ValueError(f"{self.name}: unknown statistic {self.statistic!r}")
        if self.statistic == "quantile" and (
            self.level is None or not 0 <= self.level <= 100
        ):
            raise ValueError(f"{self.name}: a quantile needs a level from 0 to 100")


@dataclass(frozen=True)
class WindowSum:
    """The sum of ``column`` over the ``days`` days immediately before or after the current day."""

    name: str
    column: str
    days: int

    def __post_init__(self) -> None:
        _validate_days(self.name, self.days)


def rolling_mean(column: str, days: int) -> Feature:
    """Create a rolling mean feature with its conventional name, such as ``qty_7d_avg``."""
    return Feature(f"{column}_{days}d_avg", column, days, "avg")


def rolling_quantile(column: str, days: int, level: int) -> Feature:
    """Create a rolling percentile feature with its conventional name, such as ``qty_7d_q90``."""
    return Feature(f"{column}_{days}d_q{level}", column, days, "quantile", level)


def parse_features(config: Mapping[str, tuple]) -> tuple[Feature, ...]:
    """Parse features from a ``{name: (column, days, statistic, level)}`` config mapping."""
    return tuple(Feature(name, *values) for name, values in config.items())


def parse_window_sums(config: Mapping[str, tuple]) -> tuple[WindowSum, ...]:
    """Parse targets or trailing sums from a ``{name: (column, days)}`` config mapping."""
    return tuple(WindowSum(name, *values) for name, values in config.items())


def target_name(horizon: int) -> str:
    """Return the name of the column for units sold in the ``horizon`` days after a row's day."""
    return f"next_{horizon}d"


DEFAULT_FEATURES = tuple(
    feature
    for days in (7, 14, 21)
    for feature in (
        rolling_mean("qty", days),
        *(rolling_quantile("qty", days, level) for level in (10, 50, 90)),
    )
)


@dataclass(frozen=True)
class Output:
    """A quantile forecast of ``target``, by default the units sold in the next ``horizon`` days."""

    horizon: int
    quantile: float
    target: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "target", self.target or target_name(self.horizon))

    @property
    def percent(self) -> int:
        """The quantile as a percentage, truncated like a request's level: 0.29 gives 28."""
        return int(self.quantile * 100)

    @property
    def label(self) -> str:
        return f"pred_{self.horizon}d_q{self.percent}"


@dataclass(frozen=True)
class ModelSpec:
    """Configuration shared by training and scoring, saved with the model.

    ``inputs`` lists the columns in coefficient order; by default price, qty and all features.
    ``targets`` default to the units sold within each horizon. Each horizon uses the target named
    ``next_{horizon}d``, falling back to the only target with the same window length.
    """

    features: tuple[Feature, ...] = DEFAULT_FEATURES
    horizons: tuple[int, ...] = HORIZONS
    quantiles: tuple[float, ...] = QUANTILES
    inputs: tuple[str, ...] | None = None
    targets: tuple[WindowSum, ...] | None = None

    def __post_init__(self) -> None:
        if self.inputs is None:
            names = (feature.name for feature in self.features)
            object.__setattr__(self, "inputs", ("price", "qty", *names))
        if self.targets is None:
            default_targets = (
                WindowSum(target_name(days), "qty", days) for days in self.horizons
            )
            object.__setattr__(self, "targets", default_targets)
        for field in ("features", "horizons", "quantiles", "inputs", "targets"):
            object.__setattr__(self, field, tuple(getattr(self, field)))
        if not self.outputs:
            raise ValueError("a model needs at least one horizon and one quantile")
        for horizon in self.horizons:
            _validate_days("horizon", horizon)
        if not all(0 < quantile < 1 for quantile in self.quantiles):
            raise ValueError(f"quantiles must lie between 0 and 1: {self.quantiles}")
        if len(set(self.labels)) < len(self.labels):
            raise ValueError(f"two forecasts would share a column: {self.labels}")
        names = [
            *SALES_COLUMNS,
            *(column.name for column in (*self.features, *self.targets)),
        ]
        if len(set(names)) < len(names):
            raise ValueError(f"features and targets need names of their own: {names}")

    def _target_of(self, horizon: int) -> str:
        name_matches = [
            target for target in self.targets if target.name == target_name(horizon)
        ]
        candidates = name_matches or [
            target for target in self.targets if target.days == horizon
        ]
        if len(candidates) != 1:
            raise ValueError(
                f"horizon {horizon} needs one target, such as {target_name(horizon)}"
            )
        return candidates[0].name

    def require_columns(self, available: Collection[str] = SALES_COLUMNS) -> None:
        """Raise ``ValueError`` if the spec reads columns other than ``available`` or its features."""
        window_columns = {window.column for window in (*self.features, *self.targets)}
        raw_inputs = set(self.inputs) - {feature.name for feature in self.features}
        if unknown := sorted((window_columns | raw_inputs) - set(available)):
            raise ValueError(f"unknown columns {unknown}; there are {list(available)}")

    def output(self, label: str) -> Output:
        """Return the output whose column name is ``label``."""
        if label not in self.labels:
            raise ValueError(
                f"the model has no forecast {label}; it has {list(self.labels)}"
            )
        return self.outputs[self.labels.index(label)]

    @property
    def outputs(self) -> tuple[Output, ...]:
        """The forecasts in column order: by quantile, then horizon."""
        return tuple(
            Output(h, q, self._target_of(h))
            for q in self.quantiles
            for h in self.horizons
        )

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(output.label for output in self.outputs)

    @property
    def fit_columns(self) -> tuple[str, ...]:
        """The input and target columns required in a training row."""
        return (*self.inputs, *(target.name for target in self.targets))

    @property
    def lookback(self) -> int:
        """Days of history, including the current day, needed to compute one day's inputs."""
        return max((feature.days for feature in self.features), default=1)

    @property
    def lookahead(self) -> int:
        """Days that must pass before all targets of a day are known."""
        return max(target.days for target in self.targets)

    def to_dict(self) -> dict:
        """Serialize to JSON values in the formats ``parse_features`` and ``parse_window_sums`` take."""
        features = {feature.name: astuple(feature)[1:] for feature in self.features}
        targets = {target.name: astuple(target)[1:] for target in self.targets}
        return {**asdict(self), "features": features, "targets": targets}

    @classmethod
    def from_dict(cls, config: Mapping) -> ModelSpec:
        """Deserialize the output of ``to_dict``. Missing keys use their defaults."""
        fields = dict(config)
        if "features" in fields:
            fields["features"] = parse_features(fields["features"])
        if "targets" in fields:
            fields["targets"] = parse_window_sums(fields["targets"])
        return cls(**fields)


DEFAULT_SPEC = ModelSpec()
