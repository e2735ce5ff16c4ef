"""Validate flight codes and names against the carrier and airport lookup tables, and track name changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import percent
from skyledger.functions.clock import flight_month
from skyledger.functions.outcomes import was_cancelled
from skyledger.functions.text import tidy_code
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.schema import AIRLINE_ROUTE_KEY, ROUTE_KEY, ROUTE_GROUP_KEY
from skyledger.sources.scratch import materialize

# Maps each validated field to its (code column, name column).
_CODE_NAME_COLUMNS = {
    "airline": ("airline_code", "airline"),
    "origin": ("origin", "origin_city"),
    "dest": ("dest", "dest_city"),
}


def lookup_mismatches(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return unknown codes and names that differ from the lookup tables, with their first and last dates."""
    observed_df = (
        flights.select("fl_date", _explode_codes())
        .groupBy("field", "code", "seen_name")
        .agg(
            F.count("*").alias("flights"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )
    airline_lookup_df = carriers.selectExpr(
        "'airline' AS field", "airline_code AS code", "airline AS listed_name"
    )
    airport_lookup_df = airports.select(
        F.explode(F.lit(list(ROUTE_KEY))), "airport_code", "city"
    )
    lookup_df = airline_lookup_df.union(airport_lookup_df).withColumn(
        "listed", F.lit(True)
    )

    name_differs = F.isnotnull("listed_name") & ~F.col("seen_name").eqNullSafe(
        F.col("listed_name")
    )
    mismatch_type = F.when(F.isnull("listed"), "unknown_code").when(
        name_differs, "name_differs"
    )
    return (
        observed_df.join(lookup_df, ["field", "code"], "left")
        .withColumn("problem", mismatch_type)
        .where(F.isnotnull("problem"))
        .select(
            "field",
            "code",
            "seen_name",
            "problem",
            "listed_name",
            "flights",
            "first_date",
            "last_date",
        )
    )


def conformed_route_stats(
    flights: DataFrame,
    airports: DataFrame,
    carriers: DataFrame,
    min_flights: int = MIN_FLIGHTS,
) -> DataFrame:
    """Aggregate route metrics by normalized codes only, then join the current names.

    Gold groups by names as well as codes, so a renamed airline or a respelled city splits a route.
    `source_groups` is the number of gold groups merged into each row.
    """
    route_groups_df = flights.groupBy(*ROUTE_GROUP_KEY).agg(
        F.count("*").alias("flights"),
        F.count_if(was_cancelled()).alias("cancelled"),
        F.count("arr_delay").alias("timed"),
        F.sum("arr_delay").alias("minutes"),
    )
    metrics = {
        "total_flights": F.sum("flights"),
        "source_groups": F.count("*"),
        "avg_arr_delay": F.try_divide(F.sum("minutes"), F.sum("timed")),
        "cancelled_pct": percent(F.sum("cancelled"), F.sum("flights")),
    }
    route_stats_df = (
        route_groups_df.groupBy(*map(tidy_code, AIRLINE_ROUTE_KEY))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .where(F.col("total_flights") >= min_flights)
        .join(carriers.select("airline_code", "airline"), "airline_code", "left")
    )
    for airport_col in ROUTE_KEY:
        route_stats_df = route_stats_df.join(
            airports.selectExpr(
                f"airport_code AS {airport_col}", f"city AS {airport_col}_city"
            ),
            airport_col,
            "left",
        )
    return route_stats_df.select(
        *AIRLINE_ROUTE_KEY, "airline", "origin_city", "dest_city", *metrics
    )


def name_history(flights: DataFrame, min_mentions: int = 3) -> DataFrame:
    """Build a type 2 slowly changing dimension of airline and airport names, one row per code and version.

    A version starts in a month where a new name is the most frequent and occurs at least `min_mentions` times,
    so a rare misspelling does not start one. Other months belong to the preceding version, or to the first if
    none precedes them. A code with no qualifying month uses its most frequent name overall. Occurrences of the
    version's name are counted in `mentions`, and those of any other name in `other_mentions`.
    """
    code_key = ["kind", "code"]
    mentions = F.col("mentions")
    seen_name = F.col("seen_name")
    entity_type = F.when(F.col("field") == "airline", "airline").otherwise("airport")
    monthly_counts_df = materialize(
        flights.select(flight_month(), _explode_codes())
        .dropna(subset=["code", "seen_name"])
        .groupBy(entity_type.alias("kind"), "code", "flight_month", seen_name)
        .agg(F.count("*").alias("mentions"))
    )
    most_frequent_name = F.min_by(seen_name, F.struct(-mentions, seen_name))
    total_counts_df = monthly_counts_df.groupBy(*code_key, seen_name).agg(
        F.sum(mentions).alias("mentions")
    )
    month_window = Window.partitionBy(*code_key).orderBy("flight_month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_names = [
        F.last("leader", ignorenulls=True).over(month_window),
        F.first("leader", True).over(unbounded_window),
    ]
    monthly_names_df = (
        monthly_counts_df.groupBy(*code_key, "flight_month")
        .agg(
            F.when(F.max(mentions) >= min_mentions, most_frequent_name).alias("leader")
        )
        .join(
            total_counts_df.groupBy(*code_key).agg(
                most_frequent_name.alias("commonest")
            ),
            code_key,
        )
        .select(
            *code_key,
            "flight_month",
            F.coalesce(*filled_names, "commonest").alias("name"),
        )
    )
    matching_mentions = F.sum(F.when(seen_name == F.col("name"), mentions).otherwise(0))
    monthly_history_df = (
        monthly_counts_df.join(monthly_names_df, [*code_key, "flight_month"])
        .groupBy(*code_key, "flight_month", "name")
        .agg(
            matching_mentions.alias("mentions"),
            (F.sum(mentions) - matching_mentions).alias("other_mentions"),
        )
    )
    return (
        monthly_history_df.withColumn(
            "renamed", ~F.lag("name").over(month_window).eqNullSafe(F.col("name"))
        )
        .withColumn("version_no", F.count_if("renamed").over(month_window).cast("int"))
        .withColumn("latest", F.lead("name").over(month_window).isNull())
        .groupBy(*code_key, "version_no", "name")
        .agg(
            F.min("flight_month").alias("first_month"),
            F.max("flight_month").alias("last_month"),
            F.bool_or("latest").alias("is_current"),
            F.sum(mentions).alias("mentions"),
            F.sum("other_mentions").alias("other_mentions"),
        )
    )


def _explode_codes() -> Column:
    """Explode a flight's three codes into rows of `field`, `code` and `seen_name`."""
    code_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(code_col).alias("code"),
            F.col(name_col).alias("seen_name"),
        )
        for field, (code_col, name_col) in _CODE_NAME_COLUMNS.items()
    ]
    return F.inline(F.array(*code_structs))
