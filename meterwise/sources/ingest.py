"""Ingestion: declared-schema scans that turn raw deliveries into clean tables.

Raw readings arrive more than once (repeats, re-deliveries and corrections),
supply rows spell feeder ids loosely and the roster lists some meters twice.
These functions give one current row per key, in a form every later operator
can trust.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.columns import is_on_quarter_hour, nan_to_null, normalize_feeder_key

READING_COLUMNS = [f.name for f in schemas.METER_READINGS.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def quarantine_reason() -> F.Column:
    return (
        F.when(F.col("meter_id").isNull(), F.lit("null meter_id"))
        .when(F.col("timestamp").isNull(), F.lit("null timestamp"))
        .when(~is_on_quarter_hour("timestamp"), F.lit("timestamp off the 15-minute grid"))
    )


def split_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into (valid rows with NaN nulled, quarantined rows with a reason)."""
    tagged = raw.select(*READING_COLUMNS).withColumn("_reason", quarantine_reason())
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason").withColumn(
        "consumption_kwh", nan_to_null("consumption_kwh")
    )
    quarantine = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantine


def current_row_key() -> F.Column:
    """Ordering key of a delivery: the current row of a key is the one with the largest key.

    Latest ``received_at`` first; among equal arrivals a present value beats
    a missing one and a larger value a smaller one; the remaining columns
    only make the choice deterministic between otherwise equal rows.
    """
    kwh = F.col("consumption_kwh")
    return F.struct(
        F.col("received_at"), kwh.isNotNull().alias("_has"), kwh,
        *[F.col(c) for c in ("locality", "feeder_id", "category", "is_anomaly", "anomaly_type")],
    )


def current_readings(valid: DataFrame) -> DataFrame:
    """Keep the current delivery of every (meter_id, timestamp).

    One aggregate that is reduced map-side, so readings are moved once, and
    even a row copied into a large share of all rows crosses the exchange
    only once per task.
    """
    best = valid.groupBy("meter_id", "timestamp").agg(F.max(current_row_key()).alias("_row"))
    return best.select("meter_id", "timestamp", "_row.*").select(*READING_COLUMNS)


def ingest_meter_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw readings to (clean readings, quarantine)."""
    valid, quarantine = split_readings(raw)
    return current_readings(valid), quarantine


def ingest_feeder_supply(raw: DataFrame) -> DataFrame:
    """Section readings to one total per (canonical feeder, 15-minute slot).

    Repeated rows cannot change a section's maximum, so no separate distinct
    pass is needed: the section value is the largest non-null reading of the
    (section, slot), and the feeder total sums its sections.  Both steps are
    partial aggregates, reduced map-side before their exchanges.
    """
    sections = (
        raw.select(
            normalize_feeder_key("feeder_id").alias("feeder_id"),
            "section_id",
            "timestamp",
            nan_to_null("total_kwh").alias("total_kwh"),
        )
        .groupBy("feeder_id", "section_id", "timestamp")
        .agg(F.max("total_kwh").alias("section_kwh"))
    )
    return sections.groupBy("feeder_id", "timestamp").agg(
        F.sum("section_kwh").alias("total_kwh"),
        F.count(F.col("section_id")).cast("long").alias("sections"),
    )


def ingest_meter_roster(raw: DataFrame) -> DataFrame:
    """One row per meter_id; repeated roster rows are identical copies."""
    cols = [f.name for f in schemas.METER_ROSTER.fields]
    return raw.select(*cols).filter(F.col("meter_id").isNotNull()).dropDuplicates(["meter_id"])


def loss_feeders(cohorts: DataFrame) -> DataFrame:
    """Distinct lossy feeder ids named anywhere in the fault manifest."""
    return (
        cohorts.select(F.explode("feeder_loss_feeders").alias("feeder_id"))
        .filter(F.col("feeder_id").isNotNull())
        .distinct()
    )


# Manifest list columns and the cohort name each one stands for.
COHORT_LISTS = (
    ("theft_meters", "theft"),
    ("tamper_meters", "tamper"),
    ("peer_meters", "peer"),
    ("feeder_loss_feeders", "feeder_loss"),
)


def cohort_members(cohorts: DataFrame) -> DataFrame:
    """One row per distinct (cohort, member) over every manifest row; null or empty lists add nothing."""
    stacked = cohorts.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("cohort"), F.col(col).alias("members")) for col, name in COHORT_LISTS
        ])).alias("c")
    )
    return (
        stacked.select(F.col("c.cohort").alias("cohort"), F.explode_outer("c.members").alias("member"))
        .filter(F.col("member").isNotNull())
        .distinct()
    )
