"""Entry points that run the performance reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.cleaning import read_clean_flights
from skyledger.plans.gold import route_stats
from skyledger.reports import airlines, airports, rankings, routes, services
from skyledger.sources.dataset import read_table


def worst_routes_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 gold routes with the highest average arrival delay."""
    return rankings.worst_routes_by_delay(
        route_stats(read_clean_flights(spark, data_dir))
    )


def worst_routes_by_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 routes with the highest cancellation rate."""
    return rankings.worst_routes_by_cancellation(read_clean_flights(spark, data_dir))


def worst_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by arrival delay and by cancellation rate."""
    return rankings.worst_airlines(read_clean_flights(spark, data_dir))


def worst_routes_per_airline_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three routes with the most delay minutes per airline and year."""
    return rankings.worst_routes_per_airline_year(read_clean_flights(spark, data_dir))


def reliable_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delays and sample sizes for routes with at least 100 flights."""
    return routes.reliable_route_stats(read_clean_flights(spark, data_dir))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay percentiles and a trimmed mean per airline route."""
    return routes.route_delay_percentiles(read_clean_flights(spark, data_dir))


def route_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 28-day metrics per airline route."""
    return routes.route_rolling_delay(read_clean_flights(spark, data_dir))


def small_sample_adjusted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink route metrics toward the airline mean, with stronger shrinkage for smaller samples."""
    return routes.small_sample_adjusted_routes(read_clean_flights(spark, data_dir))


def airline_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's monthly on-time performance with earlier months and other airlines."""
    return airlines.airline_monthly_trend(read_clean_flights(spark, data_dir))


def delay_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes in each airline's average delay to performance and route mix."""
    return airlines.delay_change_attribution(read_clean_flights(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's yearly delay minutes by cause."""
    return airlines.delay_cause_shares(read_clean_flights(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly cancellations by reason."""
    return airlines.cancellation_reasons(read_clean_flights(spark, data_dir))


def airline_vs_route_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's delays with those of competitors on the same routes."""
    return airlines.airline_vs_route_peers(read_clean_flights(spark, data_dir))


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of schedule padding on each airline's on-time performance."""
    return airlines.schedule_padding(read_clean_flights(spark, data_dir))


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure and arrival metrics per airport."""
    return airports.airport_scorecard(
        read_clean_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def on_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time metrics by airline, origin and year, with all subtotals."""
    return airports.on_time_cube(read_clean_flights(spark, data_dir))


def hour_weekday_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by airport, weekday and hour."""
    return airports.hour_weekday_delays(read_clean_flights(spark, data_dir))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by airport and number of other departures within 30 minutes."""
    return airports.departure_congestion(read_clean_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days when an airport's disruption rate was at least twice its trailing baseline."""
    return airports.airport_disruption_spells(read_clean_flights(spark, data_dir))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight numbers that were mostly late or cancelled over consecutive months."""
    return services.chronically_late_flights(read_clean_flights(spark, data_dir))


def worst_route_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year persistence of the worst routes, by route size."""
    return rankings.worst_route_persistence(read_clean_flights(spark, data_dir))


def airport_taxi_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi and queueing times per airport and year."""
    return airports.airport_taxi_times(read_table(spark, data_dir, "flights_raw"))
