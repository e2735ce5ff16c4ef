"""Outcome expressions for cleaned flights. Predicates return null when the outcome is unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import CAUSE_COLUMNS, CAUSES

LATE_THRESHOLD_MINUTES = 15


def arrived_late() -> Column:
    """Check whether the flight arrived at least 15 minutes late."""
    return F.col("arr_delay") >= LATE_THRESHOLD_MINUTES


def departed_late() -> Column:
    """Check whether the flight departed at least 15 minutes late."""
    return F.col("dep_delay") >= LATE_THRESHOLD_MINUTES


def was_cancelled() -> Column:
    """Check whether the flight was cancelled."""
    return F.col("cancelled") == 1


def was_diverted() -> Column:
    """Check whether the flight was diverted."""
    return F.col("diverted") == 1


def was_disrupted() -> Column:
    """Check whether the flight was cancelled or departed late."""
    return was_cancelled() | departed_late()


def primary_delay_cause() -> Column:
    """Return the cause with the most delay minutes, or null if none is positive. Break ties by `CAUSES` order."""
    max_delay = F.greatest(*CAUSE_COLUMNS)
    matches = [
        F.when(F.col(column) == max_delay, cause)
        for cause, column in zip(CAUSES, CAUSE_COLUMNS)
    ]
    return F.when(max_delay > 0, F.coalesce(*matches))
