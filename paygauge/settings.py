"""Job settings and their defaults. Override them with a TOML file that has one section per settings group."""

from __future__ import annotations

import hashlib
import json
import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path

DEFAULT_SEED = 2002

# BYR per unit of each currency used in job postings.
DEFAULT_EXCHANGE_RATES = {
    "BYR": 1.0,
    "USD": 2.95,
    "EUR": 3.4473,
    "RUR": 0.036639,
    "KZT": 0.00057104,
}

DEFAULT_WEIGHT_DECAY = {"adam": 0.0, "adamw": 0.01}
OPTIMIZERS = tuple(DEFAULT_WEIGHT_DECAY)
SCHEDULES = ("cosine", "none")
REGRESSORS = ("linear", "random_forest", "boosted_trees")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CleaningSettings:
    """Salary currency conversion and range filtering. With ``strict``, an unconvertible salary fails the job."""

    min_salary: float = 400.0
    max_salary: float = 10000.0
    rates: dict[str, float] = field(default_factory=DEFAULT_EXCHANGE_RATES.copy)
    strict: bool = False

    def __post_init__(self) -> None:
        _require(
            self.min_salary < self.max_salary, "min_salary must be below max_salary"
        )


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the stratified train/validation/test split.

    ``holdout_fraction`` of the rows are held out from training, and ``test_fraction`` of those form the test set.
    With ``strict``, the job fails if the salaries cannot fill ``bins`` strata of at least two rows each.
    """

    holdout_fraction: float = 0.3
    test_fraction: float = 0.5
    seed: int = DEFAULT_SEED
    bins: int = 10
    strict: bool = False

    def __post_init__(self) -> None:
        _require(
            0 <= self.holdout_fraction <= 1, "holdout_fraction must lie between 0 and 1"
        )
        _require(0 <= self.test_fraction <= 1, "test_fraction must lie between 0 and 1")
        _require(self.bins >= 1, "bins must be at least 1")


@dataclass(frozen=True)
class DataSettings:
    """Model input encoding. ``widths`` holds the cardinalities of the experience, employment and role features."""

    max_length: int = 256
    log_target: bool = True
    widths: tuple[int, ...] = (4, 3, 174)

    def __post_init__(self) -> None:
        object.__setattr__(self, "widths", tuple(self.widths))
        _require(self.max_length >= 2, "max_length must leave room for [CLS] and [SEP]")
        _require(
            len(self.widths) == 3 and min(self.widths) >= 1,
            "widths must be three positive numbers",
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Architecture and training hyperparameters for the neural model.

    The cosine schedule advances once per optimizer step: it decays from ``lr`` to ``min_lr`` over ``half_period``
    steps, then rises back over the same number. AdamW applies ``weight_decay`` directly to the weights (default
    0.01); Adam applies it to the gradients as an L2 penalty (default 0).

    ``shards`` is the number of training data shards, one per task. They train in parallel for an epoch before their
    models are averaged, so more shards mean fewer steps per epoch. Set it to 0 to derive it from the training row
    count. ``full_batch`` instead makes one exact update per epoch, and ``batch_size`` then only affects ``val_loss``.
    """

    hidden_size: int = 64
    dropout: float = 0.1
    optimizer: str = "adamw"
    lr: float = 0.001
    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8
    weight_decay: float | None = None
    lr_scheduler: str = "cosine"
    half_period: int = 20
    min_lr: float = 0.00001
    epochs: int = 15
    batch_size: int = 64
    grad_accum: int = 1
    shards: int = 0
    full_batch: bool = False
    seed: int = DEFAULT_SEED

    @property
    def applied_weight_decay(self) -> float:
        return (
            DEFAULT_WEIGHT_DECAY[self.optimizer]
            if self.weight_decay is None
            else self.weight_decay
        )

    def __post_init__(self) -> None:
        object.__setattr__(self, "betas", tuple(self.betas))
        _require(
            [0 <= beta < 1 for beta in self.betas] == [True, True],
            "betas must be two shares below 1",
        )
        _require(self.epsilon > 0, "epsilon must be above 0")
        _require(
            (self.weight_decay or 0) >= 0 and self.shards >= 0,
            "weight_decay and shards must not be negative",
        )
        _require(
            not (self.full_batch and self.dropout), "full_batch needs a dropout of 0"
        )
        _require(self.optimizer in OPTIMIZERS, f"optimizer must be one of {OPTIMIZERS}")
        _require(
            self.lr_scheduler in SCHEDULES, f"lr_scheduler must be one of {SCHEDULES}"
        )
        _require(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")
        _require(
            self.batch_size >= 2, "batch normalization needs a batch_size of at least 2"
        )
        for name in ("hidden_size", "half_period", "epochs", "grad_accum"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")


@dataclass(frozen=True)
class RegressorSettings:
    """The regressor to fit instead of the neural model. Fields other than ``model`` apply only to tree ensembles."""

    model: str = "linear"
    trees: int = 20
    max_depth: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        _require(self.model in REGRESSORS, f"model must be one of {REGRESSORS}")


@dataclass(frozen=True)
class Settings:
    """All settings groups. Field names match the TOML section names."""

    cleaning: CleaningSettings = field(default_factory=CleaningSettings)
    split: SplitSettings = field(default_factory=SplitSettings)
    data: DataSettings = field(default_factory=DataSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    regressor: RegressorSettings = field(default_factory=RegressorSettings)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file. Unknown sections and keys raise, so typos are not silently ignored."""
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        section_types = {group.name: group.default_factory for group in fields(cls)}
        for name, values in sections.items():
            _require(name in section_types, f"unknown section [{name}] in {path}")
            unknown_keys = set(values) - {
                setting.name for setting in fields(section_types[name])
            }
            _require(
                not unknown_keys,
                f"unknown settings {sorted(unknown_keys)} in section [{name}] of {path}",
            )
        return cls(
            **{name: section_types[name](**values) for name, values in sections.items()}
        )


def digest(*values: object) -> str:
    """Return a short, deterministic hash of the given settings and inputs."""
    serialized = json.dumps(values, sort_keys=True, default=repr)
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]
