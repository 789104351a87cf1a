"""Jobs over a folder of input tables, one function per query.

Every function takes ``(spark, data_dir)`` -- ``data_dir`` holds
``meter_readings``, ``meter_roster``, ``feeder_supply``, ``fault_cohorts``
and ``saved_reports`` as Parquet -- and returns its result as a DataFrame
with the documented columns.  Jobs that publish tables write them under the
shared folder of ``spark.checkpoint.dir`` and return the written copy.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import normalize_feeder_key
from meterwise.operators import (
    aggregates,
    balance,
    cleaning,
    detection,
    features,
    forecasting,
    history,
    load_shapes,
    placement,
    profiling,
    selection,
    summaries,
    views,
)
from meterwise.operators.features import DETECTION_FEATURES, FORECAST_FEATURES
from meterwise.plans import storage
from meterwise.plans.tables import DETECTION_TRAIN_DAYS, FORECAST_TRAIN_DAYS, Inputs
from meterwise.sources import ingest

# The instant serving views and reports are stamped with unless one is given:
# midnight UTC after the last day of the readings' 90-day span.
DEFAULT_AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)

# Midnights after the last day of each month, at which feeders are asked for.
MONTH_ENDS = (dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1))

# The detection run that the latest is compared with.
LAST_WEEK = dt.datetime(2025, 3, 25)

READING_COLUMNS = ingest.READING_COLUMNS


# ----------------------------------------------------------------------------
# Ingestion
# ----------------------------------------------------------------------------
def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings (current row per key) written as a table; off-grid rows go to quarantine."""
    clean, quarantine = ingest.ingest_meter_readings(Inputs(spark, data_dir).raw("meter_readings"))
    folder = storage.run_folder(spark, "ingest_meter_readings")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return storage.write_parquet(clean, f"{folder}/readings").select(*READING_COLUMNS)


def ingest_feeder_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    supply = Inputs(spark, data_dir).supply
    folder = storage.run_folder(spark, "ingest_feeder_supply")
    return storage.write_parquet(supply, f"{folder}/supply").select("feeder_id", "timestamp", "total_kwh", "sections")


def ingest_meter_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = Inputs(spark, data_dir).roster
    folder = storage.run_folder(spark, "ingest_meter_roster")
    return storage.write_parquet(roster, f"{folder}/roster")


# ----------------------------------------------------------------------------
# Cleaning
# ----------------------------------------------------------------------------
def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).interpolated.select("meter_id", "timestamp", "consumption_kwh", "was_null")


def fill_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).filled.select("meter_id", "timestamp", "category", "consumption_kwh")


def approx_category_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_group_medians(Inputs(spark, data_dir).interpolated)


def fill_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = Inputs(spark, data_dir).filled.select("meter_id", "timestamp", "consumption_kwh")
    df = features.rolling_mean(df)
    df = features.rolling_std(df)
    df = features.fill_edges(df, "meter_id", "timestamp", ["rolling_mean_24h", "rolling_std_7d"])
    return df.select("meter_id", "timestamp", "rolling_mean_24h", "rolling_std_7d")


def normalize_feeder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Inputs(spark, data_dir).raw("feeder_supply").select(F.col("feeder_id").alias("raw_feeder_id")).distinct()
    return raw.select("raw_feeder_id", normalize_feeder_key("raw_feeder_id").alias("feeder_id"))


# ----------------------------------------------------------------------------
# Rollups and energy balance
# ----------------------------------------------------------------------------
def hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).hourly_supply


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hourly_demand(Inputs(spark, data_dir).filled)


def energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).balance


def sustained_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).breaches


def max_feeder_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).gaps


def feeder_loss_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).s3


def feeder_loss_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feeders show a sustained energy mismatch, how large, and which meters hang on them."""
    t = Inputs(spark, data_dir)
    return balance.feeder_loss_screen(t.readings, t.breaches, t.gaps)


def meters_on_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return balance.meters_on_feeders(t.roster, t.loss_feeders)


def energy_loss_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy delivered, metered and lost per feeder and month."""
    return balance.loss_statement(Inputs(spark, data_dir).balance)


def attach_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    dim = t.roster.withColumn("in_roster", F.lit(True))
    j = t.deliveries.select("meter_id").distinct().join(dim, "meter_id", "left")
    return j.select("meter_id", F.coalesce("in_roster", F.lit(False)).alias("in_roster"),
                    "locality", "feeder_id", "category", "lat", "lon")


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.distinct_members(Inputs(spark, data_dir).current)


def approx_distinct_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_distinct_meters(Inputs(spark, data_dir).current)


# ----------------------------------------------------------------------------
# Features
# ----------------------------------------------------------------------------
def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.calendar_features(Inputs(spark, data_dir).slots)
    return df.select("meter_id", "timestamp", "hour_of_day", "hour", "day_of_week", "is_weekend", "month",
                     "day_of_year", "date")


def cyclic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.cyclic_features(Inputs(spark, data_dir).hourly_load.select("feeder_id", "hour_ts"))
    return df.select("feeder_id", "hour_ts", "hour_sin", "hour_cos", "dow_sin", "dow_cos")


def label_encode_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_codes(Inputs(spark, data_dir).dominant)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.rolling_mean(Inputs(spark, data_dir).filled.select("meter_id", "timestamp", "consumption_kwh"))
    return df.select("meter_id", "timestamp", "rolling_mean_24h")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.rolling_std(Inputs(spark, data_dir).filled.select("meter_id", "timestamp", "consumption_kwh"))
    return df.select("meter_id", "timestamp", "rolling_std_7d")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.lag_features(Inputs(spark, data_dir).hourly_load)
    return df.select("feeder_id", "hour_ts", "lag_1h", "lag_24h", "lag_168h")


def personal_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.personal_zscore(Inputs(spark, data_dir).filled)
    return df.select("meter_id", "timestamp", "z_personal")


def peer_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).peer_z.select("meter_id", "timestamp", "z_peer")


def detection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).detection_features


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).forecast_features


# ----------------------------------------------------------------------------
# Selection
# ----------------------------------------------------------------------------
def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.time_split(Inputs(spark, data_dir).slots,
                              days=DETECTION_TRAIN_DAYS)
    return df.select("meter_id", "timestamp", "is_train")


def trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    train = t.forecast_features.filter(F.col("hour_ts") < t.forecast_split)
    kept = selection.trainable_rows(train, "feeder_id", FORECAST_FEATURES + ["total_kwh"])
    return kept.select("feeder_id", "hour_ts", "rows")


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.trailing_period(Inputs(spark, data_dir).current, days=7, key="meter_id")
    return df.select("meter_id", "timestamp", "consumption_kwh", "is_anomaly", "anomaly_type")


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.edge_rows(Inputs(spark, data_dir).current, n=24, side="last")
    return df.select("meter_id", "timestamp", "consumption_kwh", F.col("pos").cast("int"))


def _detection_train(t: Inputs) -> DataFrame:
    f = t.detection_features
    return f.filter(F.col("timestamp") < t.detection_split)


def _training_slots(t: Inputs) -> DataFrame:
    """Meter and time of every training row; there is one per reading, so no feature has to be made."""
    return t.slots.filter(F.col("timestamp") < t.detection_split)


def sample_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.sample_per_key(_training_slots(Inputs(spark, data_dir)), n=80, seed=42)


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.stride_sample(_training_slots(Inputs(spark, data_dir)))


# ----------------------------------------------------------------------------
# Profiles and votes
# ----------------------------------------------------------------------------
def meter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).profile


def peer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).peer


def peer_baseline_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.peer_baseline_cohort(Inputs(spark, data_dir).filled)


def load_shape_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter beside the ten meters that use energy at the same times of the week.

    Also writes how many of the meters with a known peer deviation this finds,
    beside how many the peers of the same locality and category find.
    """
    t, folder = Inputs(spark, data_dir), storage.run_folder(spark, "load_shape_peers")
    shapes = storage.write_parquet(load_shapes.load_shapes(t.filled), f"{folder}/load_shapes")
    peers = storage.write_parquet(load_shapes.shape_peers(shapes), f"{folder}/peers")
    compared = storage.write_parquet(load_shapes.compare_with_peers(peers, t.profile), f"{folder}/comparison")
    register = aggregates.peer_baseline_cohort(t.filled)
    found = t.truth.filter("truth = 'PEER_DEVIATION'")
    for table, name in ((compared, "by_load_shape"), (register, "by_register")):
        found = found.join(table.select("meter_id", F.col("high_vs_peer").alias(name)), "meter_id", "left")
    recall = [F.avg(F.coalesce(F.col(c), F.lit(False)).cast("int")).alias(f"recall_{c}") for c in ("by_load_shape", "by_register")]
    found.agg(F.count("*").alias("meters"), *recall).write.parquet(f"{folder}/recall")
    return compared


def level_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).drop


def quantile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).zscore_alerts.select("meter_id", "timestamp", "if_score", "soft_alert")


def days_anomalous(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return aggregates.days_anomalous(t.zscore_alerts, t.roster)


def recent_alert_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.recent_alert_vote(Inputs(spark, data_dir).alerts)


def longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.longest_streak(detection.daily_peer_z(Inputs(spark, data_dir).peer_z))


def peer_deviation_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).s2.select("meter_id", "longest_run", "s2")


def truth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).truth


def first_fault_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.first_fault_label(Inputs(spark, data_dir).current)


def aligned_votes(t: Inputs, s1: DataFrame | None = None, days: DataFrame | None = None) -> DataFrame:
    if s1 is None or days is None:
        s1 = detection.recent_alert_vote(t.alerts) if s1 is None else s1
        days = aggregates.days_anomalous(t.alerts, t.roster) if days is None else days
    return storage.write_small(detection.align_to_roster(t.roster, s1, t.s2, t.s3, days, t.truth), "aligned_votes")


def align_to_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned_votes(Inputs(spark, data_dir))


def fuse_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.fuse_votes(aligned_votes(Inputs(spark, data_dir)))


def _flags(t: Inputs) -> DataFrame:
    return (
        t.profile.select("meter_id", "volatile")
        .join(t.drop.select("meter_id", "low_use"), "meter_id", "full_outer")
        .join(t.peer.select("meter_id", "high_vs_peer"), "meter_id", "full_outer")
    )


def classify_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return detection.classify_anomaly(aligned_votes(t), _flags(t))


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.confidence_score(aligned_votes(Inputs(spark, data_dir)))


def _explained(t: Inputs, aligned: DataFrame) -> DataFrame:
    fused = detection.fuse_votes(aligned)
    return (
        aligned.join(fused, "meter_id")
        .join(t.roster.select("meter_id", "locality", "category", "feeder_id", "lat", "lon"), "meter_id", "left")
        .join(t.profile.select("meter_id", "personal_baseline_kwh"), "meter_id", "left")
        .join(t.peer.select("meter_id", "peer_baseline_kwh", "deviation_pct"), "meter_id", "left")
        .join(t.s3.select("meter_id", "first_feeder", "max_abs_gap"), "meter_id", "left")
        .withColumn("explanation_text", detection.explanation_expr())
    )


def explanation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return _explained(t, aligned_votes(t)).select("meter_id", "explanation_text")


def assemble_results(t: Inputs, aligned: DataFrame, attributions: DataFrame | None = None) -> DataFrame:
    """The anomaly results table: one row per roster meter with votes fused into a verdict."""
    df = _explained(t, aligned)
    types = detection.classify_anomaly(aligned, _flags(t)).select("meter_id", "anomaly_type")
    df = df.join(types, "meter_id", "left").withColumn("confidence_score", detection.confidence_expr())
    if attributions is None:
        for i in (1, 2, 3):
            df = df.withColumn(f"shap_top_feature_{i}", F.lit(None).cast("string"))
    else:
        df = df.join(attributions, "meter_id", "left")
        flagged = F.col("flag_status") == "FLAGGED"
        for i in (1, 2, 3):
            c = f"shap_top_feature_{i}"
            df = df.withColumn(c, F.when(flagged, F.col(c)))
    from meterwise.schemas import RESULT_COLUMNS

    return df.select(*RESULT_COLUMNS)


def detect_anomalies_zscore_frame(t: Inputs) -> DataFrame:
    return assemble_results(t, aligned_votes(t))


def detect_anomalies_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free detection job; writes the results table and returns it."""
    results = detect_anomalies_zscore_frame(Inputs(spark, data_dir))
    folder = storage.run_folder(spark, "detect_anomalies_zscore")
    return storage.write_parquet(results, f"{folder}/anomaly_results")


def _results(t: Inputs) -> DataFrame:
    if not hasattr(t, "_zscore_results"):
        t._zscore_results = storage.checkpoint(detect_anomalies_zscore_frame(t))
    return t._zscore_results


# ----------------------------------------------------------------------------
# Forecasting (model-free)
# ----------------------------------------------------------------------------
def dominant_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).dominant


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).seasonal


def estimate_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).capacity


def approx_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_capacity(Inputs(spark, data_dir).train_hourly)


def _with_baseline(t: Inputs) -> DataFrame:
    return forecasting.attach_baseline(t.test_hourly, t.seasonal)


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_baseline(Inputs(spark, data_dir)).select("feeder_id", "hour_ts", "baseline_kwh", "from_fallback")


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return forecasting.risk_band(t.hourly_load, t.capacity).select("feeder_id", "hour_ts", "ratio", "risk_level")


def forecast_lag24_frame(t: Inputs) -> DataFrame:
    test = t.forecast_features.filter(F.col("hour_ts") >= t.forecast_split)
    return forecasting.lag24_backtest(test, t.capacity, _with_baseline(t))


def _lag24_window(t: Inputs) -> DataFrame:
    return forecasting.lag24_window(t.forecast_features, t.capacity)


def forecast_lag24(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_lag24_frame(Inputs(spark, data_dir))


def window_lag24(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lag24_window(Inputs(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_errors(forecast_lag24_frame(Inputs(spark, data_dir)))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_skill(forecast_lag24_frame(Inputs(spark, data_dir)))


# ----------------------------------------------------------------------------
# Serving views
# ----------------------------------------------------------------------------
def top_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_flagged(_results(Inputs(spark, data_dir)), 5)


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.near_misses(_results(t), t.readings)


def filter_anomalies(spark: SparkSession, data_dir: str, locality=None, anomaly_type=None, feeder_id=None,
                     min_confidence=0) -> DataFrame:
    return views.filter_anomalies(_results(Inputs(spark, data_dir)), locality, anomaly_type, feeder_id,
                                  min_confidence)


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.peak_hour(_lag24_window(Inputs(spark, data_dir)))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.zone_summary(_lag24_window(t), _results(t))


def critical_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.critical_zones(views.zone_summary(_lag24_window(t), _results(t)))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.risk_heatmap(_lag24_window(Inputs(spark, data_dir)))


def system_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.system_overview(_lag24_window(t), forecast_lag24_frame(t))


def system_overview_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """System load per window slot beside the baseline of the clock hours that the slot stands for."""
    t = Inputs(spark, data_dir)
    return views.system_overview_aligned(_lag24_window(t), forecasting.last_hours(t.forecast_features),
                                         forecast_lag24_frame(t))


def high_risk_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.high_risk_feeders(_lag24_window(Inputs(spark, data_dir)))


def feeder_forecast(spark: SparkSession, data_dir: str, feeder_id: str | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.feeder_forecast(_lag24_window(t), forecasting.forecast_skill(forecast_lag24_frame(t)), feeder_id)


def meter_detail(spark: SparkSession, data_dir: str, meter_id: str | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    recent = selection.trailing_period(t.readings, days=7, key="meter_id")
    return views.meter_detail(t.roster, _results(t), recent, meter_id)


def inspection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.inspection_priority(t.roster, _results(t))


def inspection_reports(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.inspection_reports(t.roster, _results(t), as_of)


def merge_reports(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge new reports for the top five flagged meters into the saved ones; writes the merged table."""
    t = Inputs(spark, data_dir)
    results = _results(t)
    top = views.top_flagged(results, 5).select("meter_id")
    new = views.inspection_reports(t.roster.join(top, "meter_id", "left_semi"), results, as_of)
    merged = views.merge_reports(t.raw("saved_reports"), new)
    folder = storage.run_folder(spark, "merge_reports")
    return storage.write_parquet(merged, f"{folder}/reports")


# ----------------------------------------------------------------------------
# Looking back
# ----------------------------------------------------------------------------
def feeder_at_time(spark: SparkSession, data_dir: str, moments: Sequence[dt.datetime] = MONTH_ENDS) -> DataFrame:
    """The feeder that each meter hung on at the given moments and when its saved reports were made.

    Also writes the feeder history of every meter.
    """
    t = Inputs(spark, data_dir)
    runs = storage.write_parquet(history.feeder_history(t.current), f"{storage.run_folder(spark, 'feeder_at_time')}/feeder_history")
    at = F.explode(F.array(*(F.lit(m.isoformat(" ")).cast("timestamp_ntz") for m in moments))).alias("at")
    clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("generated_at").cast("timestamp_ntz"))
    asked = runs.select("meter_id").distinct().select("meter_id", at).union(t.raw("saved_reports").select("meter_id", clock))
    return history.feeder_at(runs, asked)


def outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each feeder's meters stopped reporting, for how long, and how many were silent together."""
    t = Inputs(spark, data_dir)
    rows = storage.write_parquet(t.current.select("meter_id", "timestamp", "feeder_id", "consumption_kwh"), storage.run_folder(spark, "outage_rows"))
    outages = storage.write_parquet(history.meter_outages(rows), storage.run_folder(spark, "meter_outages"))
    return history.outage_sessions(outages)


def usage_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage levels and active meters of each feeder over 30 days, from stored daily summaries."""
    stored = storage.write_parquet(summaries.daily_usage(Inputs(spark, data_dir).current), storage.run_folder(spark, "daily_usage"))
    return summaries.rolling_usage(stored).select("feeder_id", "date", "readings", "meters", *summaries.QUANTILES)


def result_changes(spark: SparkSession, data_dir: str, since: dt.datetime = LAST_WEEK) -> DataFrame:
    """Meters whose detection result differs from what was known at ``since``; writes both versions of the results."""
    t, folder = Inputs(spark, data_dir), storage.run_folder(spark, "result_changes")
    old = storage.write_parquet(_results(t.known_by(since)), f"{folder}/old")
    new = storage.write_parquet(_results(t), f"{folder}/new")
    return summaries.changed_rows(old, new, "meter_id", ["flag_status", "confidence_score", "anomaly_type"])


def fault_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day from which a meter's use lastingly dropped or rose."""
    return history.fault_onset(Inputs(spark, data_dir).current)


def unbilled_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The energy that meters most likely failed to record each month since their use dropped for good."""
    t = Inputs(spark, data_dir)
    drops = storage.checkpoint(history.fault_onset(t.readings).filter("change = 'DROP'"))
    verdicts = _results(t).select("meter_id", "flag_status", "anomaly_type")
    lost = history.unbilled_energy(t.filled, drops).join(verdicts, "meter_id", "left")
    return storage.write_parquet(lost, f"{storage.run_folder(spark, 'unbilled_energy')}/unbilled_energy")


def misplaced_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters recorded on one feeder that another one seems to supply."""
    t = Inputs(spark, data_dir)
    return find_misplaced_meters(t.filled, t.supply)


def find_misplaced_meters(filled: DataFrame, supply: DataFrame) -> DataFrame:
    """:func:`misplaced_meters` for gap-filled readings and feeder totals; the turns are written, as two steps read them."""
    folder = storage.run_folder(filled.sparkSession, "misplaced_meters")
    meters = storage.write_parquet(placement.turns(filled, "meter_id", "consumption_kwh"), f"{folder}/meter_turns")
    rest = placement.unexplained_supply(filled, supply)
    feeders = storage.write_parquet(placement.turns(rest, "feeder_id", "rest_kwh"), f"{folder}/feeder_turns")
    latest = filled.groupBy("meter_id").agg(F.max_by(F.struct("feeder_id", "locality"), "timestamp").alias("p"))
    return placement.misplaced_meters(meters, feeders, storage.checkpoint(latest.select("meter_id", "p.*")))


# ----------------------------------------------------------------------------
# Profiling
# ----------------------------------------------------------------------------
def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_profile(Inputs(spark, data_dir).raw("meter_readings"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return profiling.value_counts(t.roster, _results(t), t.truth)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.load_profile(Inputs(spark, data_dir).current)


def load_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.load_heatmap(Inputs(spark, data_dir).current)


def _flagged_confidence(t: Inputs) -> DataFrame:
    return _results(t).filter(F.col("flag_status") == "FLAGGED").select("confidence_score")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.score_histogram(_flagged_confidence(Inputs(spark, data_dir)))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.score_density(_flagged_confidence(Inputs(spark, data_dir)))


# ----------------------------------------------------------------------------
# Attribution stand-in
# ----------------------------------------------------------------------------
def explained_rows(t: Inputs, last: int = 40, first: int = 24) -> DataFrame:
    """Per meter, the first ``first`` of its last ``last`` detection rows with no null feature."""
    f = t.detection_features.dropna(subset=DETECTION_FEATURES)
    tail = selection.edge_rows(f, n=last, side="last", out="_p")
    w = Window.partitionBy("meter_id").orderBy("timestamp")
    return tail.withColumn("_q", F.row_number().over(w)).filter(F.col("_q") <= first).drop("_p", "_q")


def attribution_ranking(phi: DataFrame) -> DataFrame:
    """Top three features per meter by mean absolute attribution, ties to the earlier feature."""
    order = F.create_map(*[x for i, n in enumerate(DETECTION_FEATURES) for x in (F.lit(n), F.lit(i))])
    means = phi.groupBy("meter_id", "feature").agg(F.avg(F.abs("phi")).alias("_m"))
    ranked = means.groupBy("meter_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_m")).alias("m"), order[F.col("feature")].alias("i"),
                                             F.col("feature").alias("f")))).alias("_r")
    )
    return ranked.select(
        "meter_id", *[F.col("_r")[i]["f"].alias(f"shap_top_feature_{i + 1}") for i in range(3)]
    )


def top_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top features of FLAGGED meters from centred-feature stand-in attributions."""
    t = Inputs(spark, data_dir)
    flagged = _results(t).filter(F.col("flag_status") == "FLAGGED").select("meter_id")
    train = _detection_train(t)
    background_n = selection.sample_per_key(train, n=80, seed=42).groupBy("meter_id").agg(
        F.count("*").alias("_bn")
    )
    means = train.groupBy("meter_id").agg(*[F.avg(c).alias(f"_mean_{c}") for c in DETECTION_FEATURES])
    rows = explained_rows(t).join(flagged, "meter_id", "left_semi")
    rows = rows.withColumn("_en", F.count("*").over(Window.partitionBy("meter_id")))
    rows = rows.join(background_n, "meter_id").filter((F.col("_en") > 4) & (F.least(F.col("_bn"), F.lit(32)) > 20))
    rows = rows.join(means, "meter_id")
    stacked = rows.select(
        "meter_id", "timestamp",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), (F.col(c) - F.col(f"_mean_{c}")).alias("phi"))
            for c in DETECTION_FEATURES
        ])).alias("a"),
    ).select("meter_id", "timestamp", "a.feature", "a.phi")
    return attribution_ranking(stacked)
