"""Model jobs: isolation-forest detection and boosted-tree demand forecasting.

Fitted models are written as model tables before anything reads them, so
no model is ever fitted twice and a lost executor never re-runs a fit.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import risk_level_for
from meterwise.operators import (
    aggregates,
    balance,
    boosting,
    day_ahead,
    detection,
    evaluation,
    forecasting,
    iforest,
    labelling,
    selection,
    tuning,
    views,
)
from meterwise.operators.features import DETECTION_FEATURES, FORECAST_FEATURES
from meterwise.plans import queries, storage
from meterwise.plans.tables import Inputs
from meterwise.sources import ingest


# ----------------------------------------------------------------------------
# Detection
# ----------------------------------------------------------------------------
def forest_training_rows(t: Inputs) -> DataFrame:
    """First 60 days of detection features, thinned to about 2,500 rows per meter, nulls dropped."""
    train = t.detection_features.filter(
        F.col("timestamp") < t.detection_split
    )
    return selection.stride_sample(train).dropna(subset=DETECTION_FEATURES)


def _fills_tasks(t: Inputs) -> bool:
    """Whether the readings' groups of meters keep all tasks busy; meters of small fleets are spread over more instead."""
    return t.meter_groups >= int(t.spark.conf.get("spark.sql.shuffle.partitions"))


def forest_models(t: Inputs, folder: str) -> DataFrame:
    """One forest per meter, written where the meter's readings lie: a forest is large, and several steps read it."""
    if not hasattr(t, "_forests"):
        models = iforest.fit_isolation_forests(forest_training_rows(t), DETECTION_FEATURES, dealt=_fills_tasks(t))
        t._forests = storage.write_buckets(models, f"{folder}/forest_models", "meter_id", t.meter_groups)
    return t._forests


def forest_scores(t: Inputs, folder: str) -> DataFrame:
    """Every scored reading with its soft alert; the scores are written by meter, so that alerts move none of them."""
    scores = iforest.score_isolation_forests(t.detection_features, forest_models(t, folder), DETECTION_FEATURES, dealt=True)
    return detection.quantile_alerts(storage.write_buckets(scores, f"{folder}/forest_scores", "meter_id", t.meter_groups))


def forest_alerts(t: Inputs, folder: str) -> DataFrame:
    """Meter, time and ``soft_alert`` of every scored reading, for the votes that read them several times."""
    if not hasattr(t, "_forest_alerts"):
        alerts = forest_scores(t, folder).select("meter_id", "timestamp", "soft_alert")
        t._forest_alerts = storage.write_buckets(alerts, f"{folder}/forest_alerts", "meter_id", t.meter_groups)
    return t._forest_alerts


def fit_isolation_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one forest per meter and write the model table."""
    t = Inputs(spark, data_dir)
    models = forest_models(t, storage.run_folder(spark, "fit_isolation_forests"))
    return models.select("meter_id", "trees", "sample_size", "rows_used", "threshold")


def score_isolation_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    scores = forest_scores(t, storage.run_folder(spark, "score_isolation_forests"))
    return scores.select("meter_id", "timestamp", "if_score", "soft_alert", "if_pred")


def _forest_results(t: Inputs, folder: str, attributions: DataFrame | None = None) -> DataFrame:
    if not hasattr(t, "_forest_votes"):
        alerts = forest_alerts(t, folder)
        t._forest_votes = queries.aligned_votes(t, detection.recent_alert_vote(alerts), aggregates.days_anomalous(alerts, t.roster))
    return queries.assemble_results(t, t._forest_votes, attributions)


def explanation_inputs(t: Inputs, flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explained rows (first 24 of the last 40 null-free rows) and a 32-row background per flagged meter."""
    explained = queries.explained_rows(t).join(flagged, "meter_id", "left_semi")
    train = t.detection_features.filter(
        F.col("timestamp") < t.detection_split
    ).join(flagged, "meter_id", "left_semi")
    sample = selection.sample_per_key(train, n=80, seed=42)
    background = selection.sample_per_key(sample, n=32, seed=42)
    return explained, background


def forest_shapley(t: Inputs, folder: str) -> DataFrame:
    if not hasattr(t, "_shap"):
        preliminary = storage.write_parquet(_forest_results(t, folder), f"{folder}/preliminary_results")
        flagged = preliminary.filter(F.col("flag_status") == "FLAGGED").select("meter_id")
        explained, background = explanation_inputs(t, flagged)
        forests = forest_models(t, folder).join(flagged, "meter_id", "left_semi")
        phi = iforest.shapley_values(explained, background, forests, DETECTION_FEATURES, dealt=_fills_tasks(t))
        t._shap = storage.write_parquet(phi, f"{folder}/shapley_values")
    return t._shap


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return forest_shapley(t, storage.run_folder(spark, "shapley_values"))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full detection job: forests, votes, fusion, attributions, results table and summary document."""
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "detect_anomalies")
    phi = forest_shapley(t, folder)
    return _write_results(t, folder, queries.attribution_ranking(phi))


def _write_results(t: Inputs, folder: str, attributions: DataFrame) -> DataFrame:
    results = storage.write_parquet(_forest_results(t, folder, attributions), f"{folder}/anomaly_results")
    summary = queries.anomaly_summary_frame(results, t.truth)
    summary.coalesce(1).write.mode("overwrite").json(f"{folder}/anomaly_summary")
    return results


def detect_anomalies_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full detection job with each meter's baseline taken from its real peers.

    The votes stay as they are; peers change the fault type, the deviation and
    the explanation.  Metrics per fault type are written beside those that the
    meter's own baseline gives.
    """
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "detect_anomalies_cohort")
    top = queries.attribution_ranking(forest_shapley(t, folder))
    own = evaluation.per_type_metrics(spark.read.parquet(f"{folder}/preliminary_results"), t.truth)
    results = _write_results(t.with_real_peers(), folder, top)
    peers = evaluation.per_type_metrics(results, t.truth)
    both = own.withColumn("baseline", F.lit("own")).unionByName(peers.withColumn("baseline", F.lit("peers")))
    storage.write_parquet(both, f"{folder}/per_type_metrics")
    return results


def plant_faults(t: Inputs, seed: int = 42) -> Inputs:
    """Readings and matching supply with known faults in them, as ``benchmark_detection`` needs.

    Returns the inputs of a new folder that holds all four tables.  Labels
    that the readings had are replaced by those of the planted faults.
    """
    cohorts = storage.checkpoint(labelling.assign_cohorts(t.roster, seed=seed))
    planted = labelling.inject_faults(t.readings, cohorts, seed, ("locality", "feeder_id", "category", "received_at"))
    lossy = cohorts.filter("cohort = 'feeder_loss'").select(F.col("member").alias("feeder_id"))
    folder = storage.run_folder(t.spark, "planted_faults")

    def members(cohort: str) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("cohort") == cohort, F.col("member"))))

    readings = storage.write_parquet(planted, ingest.table_path(folder, "meter_readings"))
    supply = labelling.derive_supply(readings, lossy, seed).withColumn("section_id", F.lit("derived"))
    manifest = cohorts.agg(members("theft").alias("theft_meters"), members("tamper").alias("tamper_meters"),
                           members("peer").alias("peer_meters"), members("feeder_loss").alias("feeder_loss_feeders"))
    for name, table in (("feeder_supply", supply), ("meter_roster", t.roster),
                        ("fault_cohorts", manifest.withColumn("manifest_id", F.lit("planted")))):
        table.write.parquet(ingest.table_path(folder, name))
    return Inputs(t.spark, folder)


def benchmark_detection(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """How well the detector recognises faults planted in one's own readings, with either kind of peers.

    One row per ``peer_scope`` (``self``: a meter's own rows, ``cohort``: the
    other meters of its locality and category) and fault type.
    """
    t = plant_faults(Inputs(spark, data_dir), seed)
    folder = storage.run_folder(spark, "benchmark_detection")
    quality = None
    for scope in ("self", "cohort"):
        # The second scope takes over everything that the first has written but the peers.
        inputs = t if scope == "self" else t.with_real_peers()
        results = storage.write_parquet(_forest_results(inputs, folder), f"{folder}/results_{scope}")
        rows = evaluation.per_type_quality(results, t.truth).select(F.lit(scope).alias("peer_scope"), "*")
        quality = rows if quality is None else quality.unionByName(rows)
    return quality


# Thresholds compared for the recent-alert, peer-deviation and feeder-loss votes.
ALERT_RATES, PEER_ZS, FEEDER_GAPS = (0.04, 0.08, 0.12), (2.0, 2.5, 3.0), (0.08, 0.12, 0.16)


def vote_levels(t: Inputs, alerts: DataFrame) -> DataFrame:
    """One row per roster meter: the level up to which each of its votes holds, and its true fault."""
    feeders = balance.first_feeder(t.readings).join(
        tuning.feeder_level(t.balance).withColumnRenamed("feeder_id", "first_feeder"), "first_feeder")
    levels = t.truth.select("meter_id", "truth")
    for table, level in ((detection.recent_alert_vote(alerts), "alert_rate"), (tuning.peer_level(t.peer_z), "peer_level"),
                         (feeders, "feeder_level")):
        levels = levels.join(table.select("meter_id", level), "meter_id", "left")
    return levels


def tune_detection_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection quality against the known faults for each combination of the three vote thresholds."""
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "tune_detection_thresholds")
    levels = storage.write_parquet(vote_levels(t, forest_alerts(t, folder)), f"{folder}/vote_levels")
    return tuning.threshold_table(spark, levels, ALERT_RATES, PEER_ZS, FEEDER_GAPS)


# ----------------------------------------------------------------------------
# Forecasting
# ----------------------------------------------------------------------------
def _features(t: Inputs, include_current: bool) -> DataFrame:
    return t.forecast_features if include_current else t.earlier_hours_features


def boosted_models(t: Inputs, folder: str, include_current: bool = True) -> DataFrame:
    attr = f"_gbt_{include_current}"
    if not hasattr(t, attr):
        f = _features(t, include_current)
        train = f.filter(F.col("hour_ts") < t.forecast_split)
        trainable = selection.trainable_rows(train, "feeder_id", FORECAST_FEATURES + ["total_kwh"])
        models = boosting.fit_boosted_trees(trainable, FORECAST_FEATURES)
        setattr(t, attr, storage.write_parquet(models, f"{folder}/forecast_models_{int(include_current)}"))
    return getattr(t, attr)


def model_backtest(t: Inputs, models: DataFrame, include_current: bool = True) -> DataFrame:
    f = _features(t, include_current)
    test = f.filter(F.col("hour_ts") >= t.forecast_split)
    pred = boosting.predict(test, models, FORECAST_FEATURES)
    rows = test.select("feeder_id", "hour_ts", "locality", "total_kwh").join(pred, ["feeder_id", "hour_ts"]).select(
        "feeder_id", "hour_ts", "locality", "total_kwh", F.greatest("prediction", F.lit(0.0)).alias("predicted_kwh")
    )
    return forecasting.backtest_rows(rows, t.capacity, forecasting.attach_baseline(t.test_hourly, t.seasonal))


def model_window(t: Inputs, models: DataFrame, hours: int = 24) -> DataFrame:
    f = t.forecast_features.dropna(subset=FORECAST_FEATURES).join(models.select("feeder_id"), "feeder_id", "left_semi")
    tail = forecasting.last_hours(f, hours)
    pred = boosting.predict(tail, models, FORECAST_FEATURES)
    rows = tail.select("feeder_id", "hour_ts", "locality", "hour").join(pred, ["feeder_id", "hour_ts"]).select(
        "feeder_id", "locality", "hour", F.greatest("prediction", F.lit(0.0)).alias("predicted_kwh")
    )
    return forecasting.window_rows(rows, t.capacity)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    models = boosted_models(t, storage.run_folder(spark, "fit_boosted_trees"))
    return models.select("feeder_id", "trees", "depth", "train_rows", "train_rmse")


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "backtest_forecast")
    bt = model_backtest(t, boosted_models(t, folder))
    return storage.write_parquet(bt, f"{folder}/forecast_results")


def operational_window(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "operational_window")
    return storage.write_parquet(model_window(t, boosted_models(t, folder)), f"{folder}/forecast_next24h")


def model_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forecast models as a table, reload them in a new session and compare predictions."""
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "model_table_round_trip")
    models = boosted_models(t, folder)
    saved = f"{folder}/saved_models"
    models.write.mode("overwrite").parquet(saved)
    other = spark.newSession()
    loaded = other.read.schema(boosting.MODEL_SCHEMA).parquet(saved)
    test = t.forecast_features.filter(F.col("hour_ts") >= t.forecast_split)
    before = boosting.predict(test, models, FORECAST_FEATURES).withColumnRenamed("prediction", "predicted_before")
    test.write.mode("overwrite").parquet(f"{folder}/test_rows")
    after = boosting.predict(other.read.parquet(f"{folder}/test_rows"), loaded, FORECAST_FEATURES)
    after.withColumnRenamed("prediction", "predicted_after").write.mode("overwrite").parquet(f"{folder}/after")
    after_here = spark.read.parquet(f"{folder}/after")
    j = before.join(after_here, ["feeder_id", "hour_ts"])
    return j.select("feeder_id", F.col("hour_ts").alias("timestamp"),
                    F.greatest("predicted_before", F.lit(0.0)).alias("predicted_before"),
                    F.greatest("predicted_after", F.lit(0.0)).alias("predicted_after"))


def _forecast_job(spark: SparkSession, data_dir: str, include_current: bool, job: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, job)
    models = boosted_models(t, folder, include_current)
    bt = storage.write_parquet(model_backtest(t, models, include_current), f"{folder}/forecast_results")
    accuracy = storage.write_parquet(forecasting.forecast_skill(bt), f"{folder}/forecast_metrics")
    if include_current:
        storage.write_parquet(model_window(t, models), f"{folder}/forecast_next24h")
        capacity = t.capacity.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("feeder_id", "capacity_kwh")))))
        capacity.coalesce(1).write.mode("overwrite").text(f"{folder}/feeder_capacity")
    return accuracy


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full forecast job; returns the accuracy table."""
    return _forecast_job(spark, data_dir, True, "forecast_demand")


def forecast_demand_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast job with rolling features ending at the previous hour."""
    return _forecast_job(spark, data_dir, False, "forecast_demand_no_leak")


def forecast_lag24_no_leak_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better the model without the running hour forecasts than the load of 24 hours before."""
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "forecast_lag24_no_leak_skill")
    models = boosted_models(t, folder, include_current=False)
    predicted = storage.write_parquet(model_backtest(t, models, include_current=False), f"{folder}/forecast_results")
    skill = forecasting.skill_over(predicted, queries.forecast_lag24_frame(t), "lag24")
    return skill.join(t.dominant.select("feeder_id", "locality"), "feeder_id", "left").select(
        "feeder_id", "locality", "hours", "rmse", "mae", "mape", "rmse_lag24", "mae_lag24", "mape_lag24",
        "improvement_pct_vs_lag24")


def day_ahead_accuracy(t: Inputs) -> DataFrame:
    """The accuracy table over the test days, each forecast from hours before its own midnight by a model of the training days."""
    midnight = F.lit("2000-01-01").cast("timestamp_ntz")
    inputs = storage.write_parquet(day_ahead.day_ahead_inputs(t.hourly_load, midnight), storage.run_folder(t.spark, "day_ahead_inputs"))
    # The split need not be a midnight: a day that it cuts belongs to the test.
    first_test_day = F.date_trunc("day", t.forecast_split).cast("timestamp_ntz")
    models = day_ahead.fit_linear(inputs.filter(F.col("hour_ts") < first_test_day))
    predicted = day_ahead.predict_linear(inputs.filter(F.col("hour_ts") >= t.forecast_split), models)
    rows = predicted.dropna(subset=["predicted_kwh"]).join(t.dominant.select("feeder_id", "locality"), "feeder_id", "left")
    return forecasting.forecast_skill(
        forecasting.backtest_rows(rows, t.capacity, forecasting.attach_baseline(t.test_hourly, t.seasonal)))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and capacity risk of every feeder for the 24 hours after the last observed hour.

    Also writes one model per feeder, and how accurate such forecasts were on the test days.
    """
    t = Inputs(spark, data_dir)
    folder = storage.run_folder(spark, "forecast_next_day")
    origin = t.hourly_load.agg(F.max("hour_ts") + F.expr("INTERVAL 1 HOUR")).scalar()
    inputs = day_ahead.day_ahead_inputs(t.hourly_load.select("feeder_id", "hour_ts", "total_kwh").union(
        day_ahead.next_hours(t.hourly_load, origin)), origin)
    inputs = storage.write_parquet(inputs, f"{folder}/inputs")
    models = storage.write_parquet(day_ahead.fit_linear(inputs), f"{folder}/day_ahead_models")
    train = t.forecast_features.filter(F.col("hour_ts") < t.forecast_split)
    served = selection.trainable_rows(train, "feeder_id", FORECAST_FEATURES + ["total_kwh"]).select("feeder_id").distinct()
    ahead = day_ahead.predict_linear(inputs.filter(F.col("hour_ts") >= origin), models).join(served, "feeder_id", "left_semi")
    based = forecasting.attach_baseline_to(ahead, t.seasonal, t.test_hourly)
    rows = based.join(t.dominant.select("feeder_id", "locality"), "feeder_id", "left").join(t.capacity, "feeder_id", "left")
    load = F.coalesce("predicted_kwh", "baseline_kwh", F.lit(0.0))
    hour = (F.timestamp_diff("HOUR", origin, F.col("hour_ts")) + 1).cast("int")
    table = rows.select("feeder_id", "locality", hour.alias("hour"), F.col("hour_ts").alias("timestamp"), load.alias("predicted_kwh"),
                        "baseline_kwh", risk_level_for(load, "capacity_kwh").alias("risk_level"))
    storage.write_parquet(day_ahead_accuracy(t), f"{folder}/day_ahead_accuracy")
    return storage.write_parquet(table, f"{folder}/next_day")


__all__ = [
    "fit_isolation_forests", "score_isolation_forests", "shapley_values", "detect_anomalies",
    "detect_anomalies_cohort", "forecast_lag24_no_leak_skill",
    "fit_boosted_trees", "backtest_forecast", "operational_window", "model_table_round_trip",
    "forecast_demand", "forecast_demand_no_leak", "forecast_next_day", "tune_detection_thresholds", "views",
]
