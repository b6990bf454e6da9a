"""Result type for model predictions and evaluation metrics."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class Scored(NamedTuple):
    """Predictions with actual values, and evaluation metrics. A metric is None if there was no data to compute it."""

    rows: DataFrame
    metrics: dict[str, float | None]

    @classmethod
    def logged(
        cls, model_name: str, rows: DataFrame, **metrics: float | None
    ) -> "Scored":
        """Log the metrics and return them with the rows."""
        log.info("%s: %s", model_name, metrics)
        return cls(rows, metrics)
