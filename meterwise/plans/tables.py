"""The standard inputs of every job, built once per job from a folder of tables.

``Inputs`` exposes the clean tables the operators share (readings, roster,
supply, filled readings, hourly rollups, features).  Each is a lazily built
DataFrame reused within one job, so identical sub-plans share exchanges.
"""
from __future__ import annotations

import copy
import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import aggregates, balance, cleaning, detection, features, selection
from meterwise.plans.storage import checkpoint, run_folder, small_reads, write_buckets, write_small
from meterwise.sources import ingest

# Detection trains on the first 60 days; forecasting on the first 75 days.
DETECTION_TRAIN_DAYS = 60
FORECAST_TRAIN_DAYS = 75

# Readings that one task holds when it works on whole meters: windows over them take about 2 KB of memory a row.
READINGS_PER_TASK = 100_000


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return ingest.read_table(self.spark, self.data_dir, name)

    def known_by(self, moment: dt.datetime) -> Inputs:
        """The inputs as they were at ``moment``: readings received and supply measured before it, with the same registers."""
        return _EarlierInputs(self, moment)

    def reused(self, df: DataFrame, name: str) -> DataFrame:
        """A table with a row per reading that a job reads several times: written by column, so each reader
        scans only what it needs, and by meter, so work on whole meters moves no reading again."""
        return write_buckets(df, run_folder(self.spark, name), "meter_id", self.meter_groups)

    @cached_property
    def meter_groups(self) -> int:
        """Into how many groups of whole meters the readings are dealt; it grows with the readings."""
        return self.raw("meter_readings").count() // READINGS_PER_TASK + 1

    # -- clean inputs ---------------------------------------------------------
    # Per-meter and per-feeder tables that several results columns read are
    # written once per job; they are small next to the readings.
    @cached_property
    def deliveries(self) -> DataFrame:
        """Every valid delivery, also superseded ones; enough for questions about meters and times only."""
        return ingest.split_readings(self.raw("meter_readings"))[0]

    @cached_property
    def slots(self) -> DataFrame:
        """Meter and time of every current reading."""
        return self.deliveries.select("meter_id", "timestamp").distinct()

    @cached_property
    def current(self) -> DataFrame:
        """The current readings, not written anywhere: for jobs that read them once."""
        return ingest.current_readings(self.deliveries)

    @cached_property
    def deliveries_by_meter(self) -> DataFrame:
        """As ``deliveries``, written by meter: readings as of several moments then come from one exchange."""
        with small_reads(self.spark):
            return self.reused(self.deliveries.repartition(self.meter_groups, "meter_id"), "deliveries")

    @cached_property
    def current_by_meter(self) -> DataFrame:
        """As ``current``, with all readings of a meter in one task of bounded size."""
        written = "deliveries_by_meter" in vars(self)
        return ingest.current_readings(
            self.deliveries_by_meter if written else self.deliveries.repartition(self.meter_groups, "meter_id"))

    @cached_property
    def readings(self) -> DataFrame:
        """The current readings out of the written series, for jobs that read them several times."""
        measured = F.when(~F.col("was_null"), F.col("consumption_kwh"))
        return self.interpolated.withColumn("consumption_kwh", measured).drop("was_null")

    @cached_property
    def roster(self) -> DataFrame:
        return checkpoint(ingest.ingest_meter_roster(self.raw("meter_roster")))

    @cached_property
    def supply(self) -> DataFrame:
        return ingest.ingest_feeder_supply(self.raw("feeder_supply"))

    @cached_property
    def cohorts(self) -> DataFrame:
        return self.raw("fault_cohorts")

    @cached_property
    def loss_feeders(self) -> DataFrame:
        return ingest.loss_feeders(self.cohorts)

    # -- cleaned series and rollups ---------------------------------------------
    @cached_property
    def interpolated(self) -> DataFrame:
        with small_reads(self.spark):
            return self.reused(cleaning.interpolate_gaps(self.current_by_meter), "interpolated")

    @cached_property
    def filled(self) -> DataFrame:
        return cleaning.fill_group_median(self.interpolated)

    @cached_property
    def hourly_load(self) -> DataFrame:
        return checkpoint(aggregates.hourly_load(self.filled))

    @cached_property
    def hourly_supply(self) -> DataFrame:
        return aggregates.hourly_supply(self.supply)

    @cached_property
    def balance(self) -> DataFrame:
        return balance.energy_balance(self.hourly_load, self.hourly_supply)

    @cached_property
    def breaches(self) -> DataFrame:
        return balance.sustained_breaches(self.balance)

    @cached_property
    def gaps(self) -> DataFrame:
        return balance.max_feeder_gap(self.balance)

    # -- detection --------------------------------------------------------------
    @cached_property
    def detection_features(self) -> DataFrame:
        return self.reused(features.detection_features(self.filled), "detection_features")

    @cached_property
    def detection_split(self) -> F.Column:
        return selection.split_point(self.deliveries, "timestamp", DETECTION_TRAIN_DAYS)

    @cached_property
    def zscore_alerts(self) -> DataFrame:
        return detection.quantile_alerts(detection.zscore_scores(features.detection_features(self.filled)))

    @cached_property
    def alerts(self) -> DataFrame:
        """Meter, time and ``soft_alert`` of every scored reading, for jobs that read them several times."""
        return self.reused(self.zscore_alerts.select("meter_id", "timestamp", "soft_alert"), "alerts")

    @cached_property
    def peer_z(self) -> DataFrame:
        return detection.peer_zscore(self.filled)

    @cached_property
    def s2(self) -> DataFrame:
        return write_small(detection.peer_deviation_vote(self.peer_z), "peer_votes")

    @cached_property
    def s3(self) -> DataFrame:
        return write_small(balance.feeder_loss_vote(self.readings, self.breaches, self.gaps), "feeder_votes")

    @cached_property
    def truth(self) -> DataFrame:
        return write_small(aggregates.truth_labels(self.readings, self.roster, self.loss_feeders), "truth")

    @cached_property
    def profile(self) -> DataFrame:
        return write_small(aggregates.meter_profile(self.filled), "profiles")

    @cached_property
    def peer(self) -> DataFrame:
        return write_small(aggregates.peer_baseline(self.filled), "peers")

    def with_real_peers(self) -> Inputs:
        """The same inputs, each meter compared with the other meters of its locality and category."""
        other = copy.copy(self)
        other.peer = write_small(aggregates.peer_baseline_cohort(self.filled), "peers")
        return other

    @cached_property
    def drop(self) -> DataFrame:
        return write_small(detection.level_drop(self.filled), "level_drops")

    # -- forecasting ------------------------------------------------------------
    @cached_property
    def dominant(self) -> DataFrame:
        return aggregates.dominant_locality(self.roster)

    @cached_property
    def forecast_features(self) -> DataFrame:
        return checkpoint(features.forecast_features(self.hourly_load, self.dominant))

    @cached_property
    def earlier_hours_features(self) -> DataFrame:
        """Forecast features whose rolling values end at the previous hour."""
        return checkpoint(features.forecast_features(self.hourly_load, self.dominant, include_current=False))

    @cached_property
    def forecast_split(self) -> F.Column:
        return selection.split_point(self.hourly_load, "hour_ts", FORECAST_TRAIN_DAYS)

    @cached_property
    def train_hourly(self) -> DataFrame:
        return self.hourly_load.filter(F.col("hour_ts") < self.forecast_split)

    @cached_property
    def test_hourly(self) -> DataFrame:
        return self.hourly_load.filter(F.col("hour_ts") >= self.forecast_split)

    @cached_property
    def capacity(self) -> DataFrame:
        return aggregates.estimate_capacity(self.train_hourly)

    @cached_property
    def seasonal(self) -> DataFrame:
        return aggregates.seasonal_baseline(self.train_hourly)


class _EarlierInputs(Inputs):
    def __init__(self, latest: Inputs, moment: dt.datetime):
        super().__init__(latest.spark, latest.data_dir)
        self.moment = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
        self.meter_groups = latest.meter_groups
        self.deliveries_by_meter = latest.deliveries_by_meter.filter(F.col("received_at") < self.moment)

    def raw(self, name: str) -> DataFrame:
        came = {"meter_readings": "received_at", "feeder_supply": "timestamp"}.get(name)
        rows = super().raw(name)
        return rows.filter(F.col(came) < self.moment) if came else rows
