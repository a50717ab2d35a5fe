"""Detector scores and their weighted sum. For every detector, higher means more anomalous."""

from __future__ import annotations

from typing import NamedTuple

from cardsieve.functions.numbers import is_finite
from cardsieve.functions.sqltext import literal
from cardsieve.sources.schemas import LABEL

# Score column of each detector: isolation forest, autoencoder, Gaussian mixture.
DETECTOR_SCORES = {"iso": "iso_score", "ae": "ae_score", "gmm": "gmm_score"}
SCORE_COLUMNS = tuple(DETECTOR_SCORES.values())
ENSEMBLE_SCORE = "ensemble_score"
WEIGHT_COLUMNS = tuple(f"w_{detector}" for detector in DETECTOR_SCORES)

HAS_SCORES = " AND ".join(map(is_finite, SCORE_COLUMNS))
HAS_LABEL = f"{LABEL} IN (0, 1)"
HAS_LABEL_AND_SCORES = f"{HAS_LABEL} AND {HAS_SCORES}"


class Weights(NamedTuple):
    """Ensemble weights. The defaults apply until the weights have been tuned."""

    iso: float = 0.4
    ae: float = 0.3
    gmm: float = 0.3

    def normalised(self) -> Weights:
        """Return the weights scaled to sum to 1, or unchanged if they sum to 0."""
        total = self.iso + self.ae + self.gmm
        return Weights(*(weight / total for weight in self)) if total else self

    def score(self) -> str:
        """Return SQL for the ensemble score. Term order is fixed because it affects rounding and therefore ties."""
        terms = (
            f"{literal(float(weight))} * {column}"
            for weight, column in zip(self, SCORE_COLUMNS)
        )
        return f"({' + '.join(terms)})"

    def all_scores(self) -> dict[str, str]:
        """Return the score expressions of each detector and the ensemble, keyed by name."""
        return {**DETECTOR_SCORES, "ensemble": self.score()}

    def columns(self) -> list[str]:
        """Return the weights as the literal columns ``w_iso``, ``w_ae`` and ``w_gmm``."""
        return [
            f"{literal(float(weight))} AS {name}"
            for name, weight in zip(WEIGHT_COLUMNS, self)
        ]
