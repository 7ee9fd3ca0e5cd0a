"""Run configuration: column roles, cleaning rules and hyperparameter grids."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from rarecast.functions.bins import Bins

AGE = "age"
AGE_GROUP = "age_group"
NO_AGE_GROUP = "none"
GENDER = "gender"
CLINIC = "clinic_id"
# Fill strategy that defers imputation to training, where each fit uses its own training mean.
TRAINING_MEAN = "training_mean"

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTING = "gradient_boosting"
# Ties between model families are broken in this order.
FAMILIES = (LOGISTIC, FOREST, BOOSTING)

# Hyperparameter grid for each model family; the last parameter varies fastest.
DEFAULT_GRIDS = {
    LOGISTIC: {"c": (0.01, 0.1, 1.0, 10.0, 100.0)},
    FOREST: {"max_depth": (5, 10), "trees": (100, 200, 300)},
    BOOSTING: {"learning_rate": (0.01, 0.1, 0.2), "trees": (100, 200, 300)},
}


@dataclass(frozen=True)
class Settings:
    """Every choice that changes a job's result. ``settings.example.toml`` explains each one."""

    key: str = "id"
    target: str = "stroke"
    measures: tuple[str, ...] = ("age", "avg_glucose_level", "bmi")
    numbers: tuple[str, ...] = ()
    flags: tuple[str, ...] = ("hypertension", "heart_disease")
    categories: tuple[str, ...] = (
        "ever_married",
        "work_type",
        "residence_type",
        "smoking_status",
    )

    drop_columns: tuple[str, ...] = ("clinic_id",)
    fill_column: str = "bmi"
    fill_strategy: str = "mean"
    excluded_genders: tuple[str, ...] = ("Other",)
    gender_codes: tuple[str, ...] = ("Male", "Female")
    max_levels: int = 2000
    age_edges: tuple[float, ...] = (0, 18, 45, 65, 100)
    age_labels: tuple[str, ...] = ("Child", "Adult", "Middle-aged", "Senior")

    rank_by_magnitude: bool = False

    seed: int = 42
    test_share: float = 0.2
    folds: int = 5
    neighbors: int = 5
    tree_bins: int = 32
    grids: Mapping[str, Mapping[str, Sequence]] = field(
        default_factory=DEFAULT_GRIDS.copy
    )
    select_on: str = "test"

    export_folder: str | None = None
    stream_interval: str | None = None
    stream_files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )
        if self.folds < 2 or self.neighbors < 1:
            raise ValueError("folds must be at least 2 and neighbors at least 1")
        if not 2 <= self.tree_bins <= 128:
            raise ValueError(
                f"tree_bins must lie between 2 and 128, not {self.tree_bins}"
            )
        if len(self.gender_codes) not in (0, 2):
            raise ValueError(
                "gender_codes names the values for 0 and for 1, or is empty"
            )
        if self.select_on not in ("test", "cv"):
            raise ValueError(
                f"select_on must be 'test' or 'cv', not {self.select_on!r}"
            )
        if not self.grids:
            raise ValueError("grids must name at least one model family")
        for family in self.grids:
            validate_model_family(family)

    @property
    def age_bins(self) -> Bins:
        return Bins(self.age_edges, self.age_labels)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return (GENDER, *self.categories)

    @property
    def required_measures(self) -> tuple[str, ...]:
        """The measures that must be present for a cleaned row to be used in training."""
        deferred_fill_col = (
            self.fill_column if self.fill_strategy == TRAINING_MEAN else None
        )
        return tuple(name for name in self.measures if name != deferred_fill_col)

    def grid(self, family: str) -> Mapping[str, Sequence]:
        if family not in self.grids:
            raise ValueError(f"The settings have no grid for {family}")
        return self.grids[family]

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file, using defaults for omitted keys."""
        with open(path, "rb") as config_file:
            config = tomllib.load(config_file)
        unknown_keys = sorted(set(config) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in config.items()}
        )


def validate_model_family(family: str) -> None:
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
        )


DEFAULTS = Settings()
