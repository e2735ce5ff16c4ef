"""Detect and resolve duplicate flight records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import cells
from skyledger.plans.cleaning import has_required_fields, parse_valid_flights
from skyledger.quality.plausibility import broken_rules
from skyledger.schema import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_TYPES, RAW_COLUMNS
from skyledger.sources.scratch import materialize


def duplicate_flight_audit(records: DataFrame) -> DataFrame:
    """Return one row per flight with multiple valid records, classified by duplicate type.

    Silver deduplicates `exact` duplicates and `cosmetic` ones, which differ only in formatting or a
    dropped column. A `conflict` remains and is double-counted; `differing_columns` lists the mismatches.

    Duplicates are rare, so a first pass hashes the key columns to find candidates, and only those
    records are compared in full. A hash collision only adds an extra candidate.
    """
    key_hash = F.xxhash64(
        *[cells.cast_cell(name, FLIGHT_TYPES[name]) for name in FLIGHT_KEY]
    )
    hashed_df = records.where(has_required_fields()).withColumn("key_hash", key_hash)
    duplicate_hashes = materialize(
        hashed_df.groupBy("key_hash")
        .count()
        .where(F.col("count") > 1)
        .select("key_hash")
    )
    raw_versions = (
        hashed_df.join(duplicate_hashes, "key_hash", "semi")
        .groupBy(*RAW_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    typed_versions = (
        parse_valid_flights(raw_versions, keep=["copies"])
        .groupBy(*FLIGHT_COLUMNS)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("spellings"))
    )

    differing_cols = [
        F.expr(
            f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in sorted(set(FLIGHT_COLUMNS) - set(FLIGHT_KEY))
    ]
    duplicate_type = (
        F.when(F.sum("spellings") == 1, "exact")
        .when(F.count("*") > 1, "conflict")
        .otherwise("cosmetic")
    )
    return (
        typed_versions.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("spellings").alias("raw_versions"),
            F.count("*").alias("typed_versions"),
            duplicate_type.alias("kind"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .where(F.col("row_count") > 1)
    )


def resolved_flights(flights: DataFrame) -> DataFrame:
    """Deduplicate by flight key, keeping the most plausible version and the number of `versions`.

    Versions are ranked by fewest rule violations (`broken_rules`), then fewest nulls, then ascending
    column values as a deterministic tiebreaker. Rows without an airline code or flight number are
    always retained, since they cannot be distinguished from other flights on the same route.

    Few flights have multiple versions, so duplicate keys are found first and only their rows are sorted.
    """
    non_key_cols = [name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY]
    violation_count = sum(
        flag.eqNullSafe(True).cast("int") for flag in broken_rules().values()
    ).alias("broken_rules")
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in non_key_cols))
    key_hash = F.when(
        F.isnotnull("airline_code") & F.isnotnull("fl_number"), F.xxhash64(*FLIGHT_KEY)
    )
    hashed_df = materialize(flights.select(*FLIGHT_COLUMNS, key_hash.alias("key_hash")))
    duplicate_hashes = materialize(
        hashed_df.groupBy("key_hash")
        .count()
        .where(F.col("count") > 1)
        .select("key_hash")
    )
    resolved_df = (
        hashed_df.join(duplicate_hashes, "key_hash", "semi")
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.min(F.struct(violation_count, null_count, *non_key_cols)).alias("best"),
            F.count("*").alias("versions"),
        )
        .select(
            *FLIGHT_KEY,
            *[f"best.{name}" for name in non_key_cols],
            "versions",
            "best.broken_rules",
        )
    )
    unique_df = hashed_df.join(duplicate_hashes, "key_hash", "anti")
    return unique_df.select(
        *FLIGHT_COLUMNS, F.lit(1).cast("long").alias("versions"), violation_count
    ).unionByName(resolved_df)
