"""Entry points that run the network analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import connections, graphs, rotations, timetable
from skyledger.plans.cleaning import read_clean_flights, read_clean_flights_in_batches
from skyledger.sources.dataset import read_table


def flight_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual times as UTC timestamps."""
    return timetable.flight_utc_times(
        read_clean_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def inferred_utc_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's UTC offset from the timetable."""
    return timetable.inferred_utc_offsets(
        read_clean_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def through_flight_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay propagation between consecutive legs of a through flight."""
    return connections.through_flight_knock_on(read_clean_flights(spark, data_dir))


def cancelled_flight_next_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next departure on each cancelled flight's route."""
    return connections.cancelled_flight_next_departure(
        read_clean_flights(spark, data_dir)
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled, cancelled and missed connections per airline and airport."""
    return connections.missed_connections(
        read_clean_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def aircraft_rotation_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer aircraft rotations and trace propagated delays to their source flights."""
    return rotations.aircraft_rotation_inference(
        read_clean_flights_in_batches(spark, data_dir),
        read_table(spark, data_dir, "airports"),
    )


def airport_delay_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's monthly PageRank, weighted by arrival delay."""
    return graphs.airport_delay_centrality(read_clean_flights(spark, data_dir))


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest path between each pair of connected airports, including mean delays."""
    return graphs.least_delay_paths(read_clean_flights(spark, data_dir))


def airline_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose arrival delay into airline, origin, destination and month effects."""
    return graphs.airline_airport_effects(read_clean_flights(spark, data_dir))


def disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster disrupted airport-days into network-wide events."""
    return graphs.disruption_clusters(read_clean_flights(spark, data_dir))
