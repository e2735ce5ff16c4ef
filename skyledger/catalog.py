"""Registry of analyses that can be run by name, and the resolver for their inputs."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.estimates import samples, sketches
from skyledger.models import causes, punctuality, route_types
from skyledger.network import connections, graphs, rotations, timetable
from skyledger.plans import appends, changes, cleaning, gold, repairs, tables
from skyledger.quality import (
    continuity,
    duplicates,
    files,
    lookups,
    plausibility,
    profiles,
    reconciliation,
    recovery,
    triage,
)
from skyledger.reports import airlines, airports, rankings, routes, services
from skyledger.sources.dataset import read_table
from skyledger.sources.deliveries import read_ordered_lines, read_records
from skyledger.sources.warehouse import Warehouse

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        rankings.worst_routes_by_delay,
        rankings.worst_routes_by_cancellation,
        rankings.worst_airlines,
        rankings.worst_routes_per_airline_year,
        rankings.worst_route_persistence,
        routes.reliable_route_stats,
        routes.route_delay_percentiles,
        routes.route_rolling_delay,
        routes.small_sample_adjusted_routes,
        airlines.airline_monthly_trend,
        airlines.delay_change_attribution,
        airlines.delay_cause_shares,
        airlines.cancellation_reasons,
        airlines.airline_vs_route_peers,
        airlines.schedule_padding,
        airports.airport_scorecard,
        airports.on_time_cube,
        airports.hour_weekday_delays,
        airports.departure_congestion,
        airports.airport_taxi_times,
        airports.airport_disruption_spells,
        services.chronically_late_flights,
        changes.gold_as_of,
        repairs.repaired_rejects,
        profiles.missing_value_profile,
        profiles.measure_profile,
        profiles.delay_cause_coverage,
        profiles.route_sample_size_bands,
        recovery.recovered_route_delays,
        files.csv_file_audit,
        files.delivery_contributions,
        duplicates.duplicate_flight_audit,
        duplicates.resolved_flights,
        reconciliation.layer_reconciliation,
        reconciliation.gold_variant_diff,
        reconciliation.gold_change_log,
        plausibility.flight_rule_violations,
        plausibility.route_delay_outliers,
        triage.route_anomaly_triage,
        lookups.lookup_mismatches,
        lookups.conformed_route_stats,
        lookups.name_history,
        continuity.reporting_gaps,
        continuity.monthly_delay_drift,
        continuity.monthly_restatement,
        timetable.flight_utc_times,
        timetable.inferred_utc_offsets,
        connections.through_flight_knock_on,
        connections.cancelled_flight_next_departure,
        connections.missed_connections,
        rotations.aircraft_rotation_inference,
        graphs.airport_delay_centrality,
        graphs.least_delay_paths,
        graphs.airline_airport_effects,
        graphs.disruption_clusters,
        sketches.approx_delay_quantiles,
        sketches.approx_distinct_services,
        sketches.approx_frequent_late_routes,
        samples.stratified_flight_sample,
        samples.bootstrap_route_intervals,
        punctuality.late_arrival_model,
        punctuality.arrival_delay_model,
        punctuality.cancellation_risk_model,
        punctuality.airline_late_rate_forecast,
        causes.delay_cause_imputation,
        route_types.route_delay_clusters,
    )
}


@dataclass(frozen=True)
class AnalysisInputResolver:
    """Resolves the input DataFrames of an analysis by parameter name.

    Layers are read from `warehouse` if it is set, and otherwise derived from the dataset
    directory `data_dir`, which also contains the lookup tables and the change feed.
    """

    spark: SparkSession
    warehouse: Warehouse | None = None
    data_dir: str | None = None
    deliveries: str | None = None

    def run(self, name: str, **settings: object) -> DataFrame:
        """Run the analysis `name`, overriding its defaults with `settings`."""
        analysis = ANALYSES[name]
        parameters = inspect.signature(analysis).parameters.values()
        inputs = [
            getattr(self, parameter.name)()
            for parameter in parameters
            if parameter.annotation is DataFrame
        ]
        return analysis(*inputs, **settings)

    def records(self) -> DataFrame:
        """Return the raw, string-typed bronze records."""
        return (
            self.warehouse.read(tables.BRONZE)
            if self.warehouse
            else self._dataset("flights_raw")
        )

    def flights(self) -> DataFrame:
        """Return the cleaned flights, excluding any metadata columns in the silver table."""
        if self.warehouse:
            return self.warehouse.read(tables.SILVER).drop(
                "change_id", tables.MONTH_COLUMN, appends.LOAD_NO, appends.PART
            )
        return self.bulk()

    def bulk(self) -> DataFrame:
        """Return the cleaned bulk-load flights from bronze, since silver may already include merged changes."""
        return cleaning.clean_flights(self.records())

    def route_stats(self) -> DataFrame:
        """Return the gold route statistics."""
        return (
            self.warehouse.read(tables.GOLD)
            if self.warehouse
            else gold.route_stats(self.flights())
        )

    def sketches(self) -> DataFrame:
        """Read the monthly service sketches from the warehouse if available, otherwise build them."""
        if self.warehouse and self.warehouse.exists(tables.SERVICE_SKETCHES):
            return self.warehouse.read(tables.SERVICE_SKETCHES)
        return sketches.build_service_sketches(self.flights())

    def lines(self) -> DataFrame:
        """Return the raw lines of the delivered files."""
        return (
            read_ordered_lines(self.spark, self.deliveries)
            if self.deliveries
            else self._dataset("flight_csv_lines")
        )

    def delivered(self) -> DataFrame:
        """Return the records from the delivered files, each with its source `file_name`."""
        if self.deliveries is None:
            raise ValueError(
                "this analysis reads the delivered files, so it needs their folder"
            )
        return read_records(self.spark, self.deliveries)

    def changes(self) -> DataFrame:
        """Return the change feed."""
        return self._dataset("flight_changes")

    def airports(self) -> DataFrame:
        """Return the airport lookup table."""
        return self._dataset("airports")

    def carriers(self) -> DataFrame:
        """Return the carrier lookup table."""
        return self._dataset("carriers")

    def _dataset(self, table: str) -> DataFrame:
        if self.data_dir is None:
            raise ValueError(
                f"this analysis reads {table}, so it needs a dataset folder"
            )
        return read_table(self.spark, self.data_dir, table)
