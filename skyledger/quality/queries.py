"""Entry points that run data quality checks on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.cleaning import read_clean_flights
from skyledger.quality import (
    continuity,
    duplicates,
    lookups,
    plausibility,
    profiles,
    reconciliation,
    recovery,
    triage,
)
from skyledger.sources.dataset import read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, `NaN` markers and blanks in each bronze column."""
    return profiles.missing_value_profile(read_table(spark, data_dir, "flights_raw"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly summary statistics for each numeric column."""
    return profiles.measure_profile(read_clean_flights(spark, data_dir))


def delay_cause_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay cause completeness per airline and flight status."""
    return profiles.delay_cause_coverage(read_clean_flights(spark, data_dir))


def recovered_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route averages after imputing missing arrival delays from other fields."""
    return recovery.recovered_route_delays(read_clean_flights(spark, data_dir))


def route_sample_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route counts and the spread of average delays per sample size band."""
    return profiles.route_sample_size_bands(read_clean_flights(spark, data_dir))


def duplicate_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights recorded more than once, as either duplicates or conflicting versions."""
    return duplicates.duplicate_flight_audit(read_table(spark, data_dir, "flights_raw"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each airline's row counts across bronze, silver and gold."""
    return reconciliation.layer_reconciliation(
        read_table(spark, data_dir, "flights_raw")
    )


def gold_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route groups that differ between gold built from silver and gold built from raw records."""
    return reconciliation.gold_variant_diff(read_table(spark, data_dir, "flights_raw"))


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that violate consistency rules."""
    return plausibility.flight_rule_violations(read_clean_flights(spark, data_dir))


def route_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose arrival delay is an outlier for their route."""
    return plausibility.route_delay_outliers(read_clean_flights(spark, data_dir))


def route_anomaly_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each outlier route average as a data error, a one-off event or a lasting pattern."""
    return triage.route_anomaly_triage(read_clean_flights(spark, data_dir))


def lookup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and names that do not match the carrier and airport lookup tables."""
    return lookups.lookup_mismatches(
        read_clean_flights(spark, data_dir),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "carriers"),
    )


def conformed_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate route metrics by normalized codes and join the current names."""
    return lookups.conformed_route_stats(
        read_clean_flights(spark, data_dir),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "carriers"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an airline has no records."""
    return continuity.reporting_gaps(read_clean_flights(spark, data_dir))


def monthly_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each airline's delay distribution."""
    return continuity.monthly_delay_drift(read_clean_flights(spark, data_dir))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving records changed each airline's metrics after the month closed."""
    return continuity.monthly_restatement(
        read_clean_flights(spark, data_dir),
        read_table(spark, data_dir, "flight_changes"),
    )


def gold_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold routes that the change feed inserts, deletes or updates."""
    return reconciliation.gold_change_log(
        read_clean_flights(spark, data_dir),
        read_table(spark, data_dir, "flight_changes"),
    )


def resolved_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per flight, resolving conflicts between versions."""
    return duplicates.resolved_flights(read_clean_flights(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of airline and airport names."""
    return lookups.name_history(read_clean_flights(spark, data_dir))
