"""Training configuration. The defaults match the production model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from cardsieve.sources.schemas import LABEL


@dataclass(frozen=True)
class ForestConfig:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of training rows that score above 0."""

    n_trees: int = 600
    sample_size: int = 256
    feature_share: float = 0.6
    contamination: float = 0.03
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.n_trees * self.sample_size <= 2**22:
            raise ValueError(
                "every task holds the forest, so n_trees * sample_size must be from 1 to 2**22"
            )


@dataclass(frozen=True)
class MixtureConfig:
    """Diagonal-covariance GMM hyperparameters. Converges when mean log-likelihood changes less than ``tolerance``."""

    n_clusters: int = 24
    max_iterations: int = 100
    tolerance: float = 1e-3
    added_variance: float = 1e-6
    seed: int = 42


@dataclass(frozen=True)
class AutoencoderConfig:
    """Autoencoder hyperparameters. Stops early after ``patience`` epochs that improve by at most ``min_improvement``.

    Each batch is split across ``n_workers`` tasks, whose weights are averaged every ``local_steps`` batches. An epoch
    therefore takes as many sequential steps as on one machine. To scale out, increase workers and batch size together.
    """

    hidden_widths: Sequence[int] = (256, 128, 64)
    latent_width: int = 32
    dropout: float = 0.2
    learning_rate: float = 1e-3
    batch_size: int = 4096
    max_epochs: int = 100
    patience: int = 3
    min_improvement: float = 1e-4
    validation_share: float = 0.1
    n_workers: int = 8
    local_steps: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.n_workers <= self.batch_size or self.local_steps < 1:
            raise ValueError(
                "n_workers must be from 1 to the batch size, and local_steps at least 1"
            )

    @property
    def worker_batch_size(self) -> int:
        return self.batch_size // self.n_workers


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for a training run: preprocessing, the three detectors and the ensemble weight search.

    The ``label`` column is only used to tune the ensemble weights. Null strings are filled with ``missing_level``, and
    a level is rare if its relative frequency in a column is at most ``rare_share``.
    """

    label: str = LABEL
    missing_level: str = "missing"
    rare_share: float = 0.01
    excluded_features: Sequence[str] = ()
    n_components: int = 64
    grid_step: float = 0.05
    forest: ForestConfig = ForestConfig()
    mixture: MixtureConfig = MixtureConfig()
    autoencoder: AutoencoderConfig = AutoencoderConfig()

    def with_changes(self, overrides: Mapping[str, Any]) -> TrainingConfig:
        """Return a copy with ``overrides`` applied. Detector settings are nested: ``{"forest": {"n_trees": 100}}``."""
        field_values = {
            name: (
                replace(getattr(self, name), **value)
                if isinstance(value, Mapping)
                else value
            )
            for name, value in overrides.items()
        }
        return replace(self, **field_values)
