"""meterwise: smart-meter and feeder analytics as Spark DataFrame operators.

The package turns 15-minute interval readings, feeder-head supply and a meter
roster into cleaned series, features, anomaly votes, demand forecasts,
evaluation metrics and serving views.  Every operator is a function from
DataFrames to a DataFrame and runs distributed on Spark; only the per-meter
and per-feeder models drop into Arrow-batched pandas code inside tasks.
"""

__version__ = "0.1.0"
