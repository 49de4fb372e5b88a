"""Named job metrics gathered in the same pass as the result (``DataFrame.observe``).

A job such as a visit count also reports how many input lines it skipped. The counts ride
along with the query that produces the result, so no second scan is needed; they become
readable once an action on the returned DataFrame has finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

_observations: dict[str, Observation] = {}


def observe(df: DataFrame, name: str, **metrics: Column) -> DataFrame:
    """Attach aggregate ``metrics`` to ``df`` under ``name``; see :func:`report`."""
    obs = Observation(name)
    _observations[name] = obs
    return df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()])


def report(name: str) -> dict:
    """The metrics of the latest run of job ``name``; blocks until an action has run."""
    return dict(_observations[name].get)
