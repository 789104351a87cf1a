"""Declared schemas of the input and result tables.

Inputs are read with these schemas rather than inferred, so a malformed file
fails loudly instead of silently changing types.
"""
from pyspark.sql import types as T

METER_READINGS = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("feeder_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("consumption_kwh", T.DoubleType()),
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

METER_ROSTER = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("feeder_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

FEEDER_SUPPLY = T.StructType(
    [
        T.StructField("feeder_id", T.StringType()),
        T.StructField("section_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("total_kwh", T.DoubleType()),
    ]
)

FAULT_COHORTS = T.StructType(
    [
        T.StructField("manifest_id", T.StringType()),
        T.StructField("theft_meters", T.ArrayType(T.StringType())),
        T.StructField("tamper_meters", T.ArrayType(T.StringType())),
        T.StructField("peer_meters", T.ArrayType(T.StringType())),
        T.StructField("feeder_loss_feeders", T.ArrayType(T.StringType())),
    ]
)

SAVED_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("priority", T.StringType()),
        T.StructField("recommendation", T.StringType()),
        T.StructField("shap_explanation", T.StringType()),
        T.StructField("evidence", T.ArrayType(T.StringType())),
        T.StructField(
            "meter",
            T.StructType(
                [
                    T.StructField("meter_id", T.StringType()),
                    T.StructField("locality", T.StringType()),
                    T.StructField("feeder_id", T.StringType()),
                    T.StructField("category", T.StringType()),
                    T.StructField("lat", T.DoubleType()),
                    T.StructField("lon", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "anomaly_details",
            T.StructType(
                [
                    T.StructField("flag_status", T.StringType()),
                    T.StructField("confidence_score", T.IntegerType()),
                    T.StructField("anomaly_type", T.StringType()),
                ]
            ),
        ),
    ]
)

ANOMALY_RESULTS = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("feeder_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("flag_status", T.StringType()),
        T.StructField("confidence_score", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("explanation_text", T.StringType()),
        T.StructField("shap_top_feature_1", T.StringType()),
        T.StructField("shap_top_feature_2", T.StringType()),
        T.StructField("shap_top_feature_3", T.StringType()),
        T.StructField("days_anomalous", T.LongType()),
        T.StructField("personal_baseline_kwh", T.DoubleType()),
        T.StructField("peer_baseline_kwh", T.DoubleType()),
        T.StructField("deviation_pct", T.DoubleType()),
    ]
)

RESULT_COLUMNS = [f.name for f in ANOMALY_RESULTS.fields]

TABLE_SCHEMAS = {
    "meter_readings": METER_READINGS,
    "meter_roster": METER_ROSTER,
    "feeder_supply": FEEDER_SUPPLY,
    "fault_cohorts": FAULT_COHORTS,
    "saved_reports": SAVED_REPORTS,
}
