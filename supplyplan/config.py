"""Parameters of the planning stages, with the default values of a standard run."""

from __future__ import annotations

from dataclasses import dataclass

# Forecast model names, in tie-break order: on equal validation WAPE the
# earlier name wins.
NAIVE = "naive_last"
ROLLING = "rolling_mean_7d"
SEASONAL = "seasonal_naive_7d"
FOREST = "random_forest"
MODEL_ORDER = (NAIVE, ROLLING, SEASONAL, FOREST)
BASELINE_MODELS = (NAIVE, ROLLING, SEASONAL)

# Velocity classes produced by the tercile split.
SLOW = "slow_mover"
MEDIUM = "medium_mover"
FAST = "fast_mover"


@dataclass(frozen=True)
class ForecastConfig:
    """Backtest layout and model settings.

    The last ``test_rows`` rows of each SKU are the test part, the
    ``validation_rows`` before them the validation part, everything earlier
    training. Positions count rows, not calendar days.
    """

    validation_rows: int = 30
    test_rows: int = 30
    min_train_rows: int = 90
    models: tuple[str, ...] = BASELINE_MODELS
    season: int = 7
    band_lower: float = 0.8
    band_upper: float = 1.2
    forest_trees: int = 20
    forest_seed: int = 42
    forest_min_examples: int = 6

    def __post_init__(self) -> None:
        if self.validation_rows <= 0 or self.test_rows <= 0 or self.min_train_rows < 0:
            raise ValueError("validation and test lengths must be positive")
        unknown = [m for m in self.models if m not in MODEL_ORDER]
        if unknown or not self.models:
            raise ValueError(f"unknown or empty model list: {unknown or self.models}")

    @property
    def required_rows(self) -> int:
        return self.min_train_rows + self.validation_rows + self.test_rows

    def ordered_models(self) -> list[str]:
        return [m for m in MODEL_ORDER if m in self.models]


FOUR_MODELS = ForecastConfig(models=MODEL_ORDER)


@dataclass(frozen=True)
class PackConfig:
    """Days of cover per velocity class, minimum order quantity and case size."""

    fast_days: int = 14
    medium_days: int = 30
    slow_days: int = 90
    other_days: int = 30
    moq: int = 100
    case_size: int = 12

    def __post_init__(self) -> None:
        if self.case_size <= 0:
            raise ValueError("case size must be positive")

    def coverage(self) -> dict[str, int]:
        return {FAST: self.fast_days, MEDIUM: self.medium_days, SLOW: self.slow_days}


@dataclass(frozen=True)
class ProductionConfig:
    """Economic batch settings and the daily capacity shared by every plant."""

    holding_cost: float = 0.5
    setup_cost: float = 500.0
    daily_capacity: float = 10000.0
    target_buffer: float = 1.05
    days_per_year: int = 365

    def __post_init__(self) -> None:
        if self.holding_cost <= 0 or self.daily_capacity <= 0:
            raise ValueError("holding cost and capacity must be positive")


@dataclass(frozen=True)
class RoutingConfig:
    """Route search settings.

    ``k`` cheapest loop-free candidates are kept per pair before the hop limit
    and the capacity threshold are applied.
    """

    default_cost: float = 50.0
    k: int = 5
    max_hops: int = 6
    capacity_threshold: float = 50.0
    plant_prefix: str = "P_"
    customer_prefix: str = "Customer"

    def __post_init__(self) -> None:
        if self.k <= 0:
            raise ValueError("k must be positive")


@dataclass(frozen=True)
class FinanceConfig:
    """Annualisation and the scenario shown as the headline of a run."""

    days_per_year: int = 365
    active_scenario: str = "base"


# Scenario parameter defaults, applied to every null or absent parameter.
SCENARIO_DEFAULTS = {
    "cogs_ratio": 0.60,
    "overhead_ratio": 0.12,
    "carrying_cost_rate": 0.20,
    "demand_uplift_pct": 0.0,
    "stockout_recovery_uplift_pct": 0.0,
    "pack_revenue_impact_pct": 0.0,
    "pack_consolidation_benefit_multiplier": 1.0,
    "adopt_pack_recommendations": False,
}


@dataclass(frozen=True)
class PlanConfig:
    """All stage settings of one planning run."""

    forecast: ForecastConfig = ForecastConfig()
    packs: PackConfig = PackConfig()
    production: ProductionConfig = ProductionConfig()
    routing: RoutingConfig = RoutingConfig()
    finance: FinanceConfig = FinanceConfig()
