"""Aggregate metrics collected during a write to avoid a second pass over the data."""

import logging
import time

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger(__name__)

PATIENCE_SECONDS = 30


class MetricsObserver:
    """Collects metrics with a Spark ``Observation``. Run one action on ``rows``, then call ``values()``."""

    def __init__(self, df: DataFrame, *metrics: Column):
        self._source = df
        self._observation = Observation()
        self._measures = [
            metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
        ]
        self.rows = df.observe(self._observation, *self._measures)

    def values(self) -> tuple:
        """Return the observed metric values, recomputing them on timeout.

        Spark reports metrics in a listener event that is dropped if the event queue is full, so waiting without a
        timeout could hang.
        """
        future = self._observation._jo.future()
        deadline = time.monotonic() + PATIENCE_SECONDS
        while not future.isCompleted():
            if time.monotonic() > deadline:
                log.warning(
                    "Spark did not report the counts of a write, so they are taken again"
                )
                return tuple(self._source.agg(*self._measures).first())
            time.sleep(0.002)
        return tuple(self._observation.get.values())
