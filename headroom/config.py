"""Configuration for all paths, thresholds and model parameters. Defaults are the home market's values."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in WGS84 degrees."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules that a raw row must pass to reach the silver layer."""

    market: BoundingBox = BoundingBox(south=5.9, north=9.9, west=79.5, east=81.9)
    outlet_pattern: str = r"^OUT_\d{5,}$"
    distributor_pattern: str = r"^DIST_(W|C|NW|S)_\d{2}$"
    sku_pattern: str = r"^SKU_\d{2}$"
    volume_range: tuple[float, float] = (-10000.0, 10000.0)
    season_years: tuple[int, int] = (2023, 2026)
    seasons: tuple[str, ...] = ("Favorable", "Moderate", "Un-Favorable")
    outlet_sizes: tuple[str, ...] = ("Small", "Medium", "Large", "Extra Large")
    outlet_types: tuple[str, ...] = (
        "Hotel",
        "Grocery",
        "SMMT",
        "Pharmacy",
        "Kiosk",
        "Bakery",
        "Eatery",
    )
    # (misspelling, correction) pairs for known typos in the outlet master.
    size_corrections: tuple[tuple[str, str], ...] = (("small", "Small"),)
    type_corrections: tuple[tuple[str, str], ...] = (
        ("Grocry", "Grocery"),
        ("Bakry", "Bakery"),
    )
    lazy_rep_max_skus: int = 2


@dataclass(frozen=True)
class CatchmentRules:
    """Parameters for deriving footfall and competition features from nearby POIs. Distances are in metres."""

    # "local" is an equirectangular projection, true to scale at ``plane_latitude``; "national_grid" is EPSG:5234.
    plane: str = "local"
    plane_latitude: float = 6.9
    count_radius: float = 1000.0
    gravity_radius: float = 1500.0
    gravity_decay: float = 0.003
    gravity_nearest: int = 50
    rival_radius: float = 500.0
    rival_exponent: float = 2.0
    rival_nearest: int = 30
    crowded_saturation: float = 0.05


@dataclass(frozen=True)
class DemandRules:
    """Parameters for gap-filling and smoothing observed sales, and for detecting supply censoring."""

    core_penetration: float = 0.5
    smoothing_rows: int = 3
    flatline_cv: float = 0.25
    signal_gravity: float = 0.5
    cultural_months: tuple[int, ...] = (3, 4)
    ceiling_quantile: float = 0.9
    forecast_quantiles: tuple[float, ...] = (0.5, 0.75, 0.9)
    target_year: int = 2026
    target_month: int = 1


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. Training is deterministic; ``seed`` is for randomised model diagnostics."""

    max_trees: int = 300
    learning_rate: float = 0.05
    # Diagnostic models use only 50 or 100 trees, too few to converge at the forecast's learning rate.
    diagnostic_learning_rate: float = 0.1
    max_depth: int = 7
    max_leaves: int = 31
    min_leaf_rows: int = 20
    patience: int = 20
    max_bins: int = 255
    # Set to 1 to fit every tree's splits to the latest residuals, at the cost of one pass per tree level.
    trees_at_once: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            2 <= self.max_leaves <= 128
            and self.max_bins >= 3
            and self.trees_at_once >= 1
        ):
            raise ValueError(
                "Use 2 to 128 leaves, at least 3 bins, and at least one tree at once"
            )


@dataclass(frozen=True)
class ClusteringParams:
    """K-means hyperparameters. A run converges when its squared centroid shift is below ``tolerance``."""

    clusters: int = 8
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-6
    seed: int = 42


@dataclass(frozen=True)
class Package:
    """A marketing package and the minimum number that a plan must allocate for fairness."""

    name: str
    cost: int
    minimum: int = 0


@dataclass(frozen=True)
class BudgetRules:
    """Funding eligibility, package costs and allocation constraints. Distances are in metres."""

    budget: int = 5_000_000
    distributors: tuple[str, ...] = ("DIST_W_01", "DIST_W_02", "DIST_W_03")
    distributor_floor: int = 1_000_000
    promotion: Package = Package("15K POSM & Discounts", 15_000)
    refurbishment: Package = Package("40K Visibility & Refurbish", 40_000, minimum=20)
    new_cooler: Package = Package("90K Core Asset Injection", 90_000, minimum=10)
    new_cooler_lift: float = 500.0
    well_equipped_coolers: int = 3
    min_lift: float = 10.0
    spacing: int = 500
    dominance_radius: float = 2000.0
    dominance_min_distance: float = 50.0
    goldmine_weight: float = 1.2
    revenue_per_liter: float = 250.0
    # Maximum number of search expansions to prove a plan near-optimal. Anything unproven is reported with the plan.
    search_widenings: int = 2
    # Up to this many candidates, exact scoring is faster than computing bounds first. Plans are the same either way.
    score_all_up_to: int = 50_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.promotion.cost < self.refurbishment.cost < self.new_cooler.cost
            or self.promotion.minimum
        ):
            raise ValueError(
                "Package costs must rise from promotion to new_cooler, and promotion takes no minimum"
            )

    @property
    def packages(self) -> tuple[Package, Package, Package]:
        """The packages in ascending order of cost."""
        return self.promotion, self.refurbishment, self.new_cooler


@dataclass(frozen=True)
class ScenarioGrid:
    """The what-if combinations of budget and demand shock that planners can choose from."""

    province: str = "Western"
    budgets: tuple[int, ...] = tuple(range(1_000_000, 10_000_001, 500_000))
    shocks_pct: tuple[int, ...] = tuple(range(-20, 21, 5))
    distributor_floor_pct: int = 20


@dataclass(frozen=True)
class Config:
    """Settings for a pipeline run.

    ``raw_dir`` holds the raw tables as ``<table>.parquet``. ``exports_dir`` optionally holds CSV exports as
    ``<dataset>/*.csv``, which are read instead of the ``export_lines`` table. Results are written under ``lake_dir``
    or, if it is unset, to a scratch directory that lasts for the Spark application's lifetime. ``narrative_writer`` is
    an optional ``module:function`` reference to a ``WriterFactory`` that connects to an LLM.
    """

    raw_dir: str
    lake_dir: str | None = None
    exports_dir: str | None = None
    narrative_writer: str | None = None
    quality: QualityRules = QualityRules()
    catchment: CatchmentRules = CatchmentRules()
    demand: DemandRules = DemandRules()
    boosting: BoostingParams = BoostingParams()
    clustering: ClusteringParams = ClusteringParams()
    spend: BudgetRules = BudgetRules()
    scenarios: ScenarioGrid = ScenarioGrid()

    @classmethod
    def from_toml(cls, path: str) -> Config:
        """Load a TOML file whose tables and keys mirror these classes. Omitted settings keep their defaults."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        if "raw_dir" not in settings:
            raise ValueError(f"{path} does not set raw_dir")
        return _apply_overrides(cls(raw_dir=settings["raw_dir"]), settings)


def _apply_overrides(default: Any, override: Any) -> Any:
    if is_dataclass(default) and isinstance(override, Mapping):
        unknown_keys = set(override) - {field.name for field in fields(default)}
        if unknown_keys:
            raise ValueError(
                f"Unknown {type(default).__name__} settings: {', '.join(sorted(unknown_keys))}"
            )
        return replace(
            default,
            **{
                name: _apply_overrides(getattr(default, name), value)
                for name, value in override.items()
            },
        )
    return (
        tuple(_apply_overrides(None, item) for item in override)
        if isinstance(override, list)
        else override
    )
