"""Warehouse table names."""

BRONZE = "bronze.flights"
DELIVERED_FILES = "bronze.delivered_files"
MALFORMED_RECORDS = "bronze.malformed_records"

SILVER = "silver.flights"
REJECTED_ROWS = "silver.rejected_rows"
REPAIRED_ROWS = "silver.repaired_rows"
CONVERSION_CHECK = "silver.conversion_check"
BACKFILL_REJECTS = "silver.backfill_rejects"
MERGED_CHANGES = "silver.merged_changes"
INVALID_CHANGES = "silver.unusable_changes"
FLIGHT_HISTORY = "silver.flight_history"
REPORTED_FLIGHTS = "silver.reported_flights"
CANCELLATION_REPORTS = "silver.cancellation_reports"
DAILY_BURSTS = "silver.daily_bursts"

GOLD = "gold.airline_route_stats"
ROUTE_MONTHS = "gold.route_months"
ROUTE_TOTALS = "gold.route_tallies"
STALE_ROUTE_MONTHS = "gold.stale_route_months"
SERVICE_SKETCHES = "gold.service_sketches"
AIRLINE_DAYS = "gold.airline_days"
AIRPORT_DELAY_WINDOWS = "gold.airport_delay_windows"
CANCELLATION_BURSTS = "gold.cancellation_bursts"
FEED_HEALTH = "gold.feed_health"

# Partition column for tables partitioned by month.
MONTH_COLUMN = "flight_month"

# Main table of each layer, in build order.
LAYER_TABLES = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

ALL_TABLES = (
    *(BRONZE, DELIVERED_FILES, MALFORMED_RECORDS),
    *(
        SILVER,
        REJECTED_ROWS,
        REPAIRED_ROWS,
        CONVERSION_CHECK,
        BACKFILL_REJECTS,
        MERGED_CHANGES,
        INVALID_CHANGES,
    ),
    *(FLIGHT_HISTORY, REPORTED_FLIGHTS, CANCELLATION_REPORTS, DAILY_BURSTS),
    *(GOLD, ROUTE_MONTHS, ROUTE_TOTALS, STALE_ROUTE_MONTHS, SERVICE_SKETCHES),
    *(AIRLINE_DAYS, AIRPORT_DELAY_WINDOWS, CANCELLATION_BURSTS, FEED_HEALTH),
)
