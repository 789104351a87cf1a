"""DataFrame -> DataFrame operators over interval data.

Modules: ``cleaning`` (gap repair), ``features`` (calendar, rolling, lag and
z-score features), ``aggregates`` (feeder rollups and per-meter profiles),
``balance`` (feeder energy balance and loss screening), ``detection`` (votes,
fusion, typing and explanations), ``forecasting`` (baselines, capacity, risk
and back-tests), ``selection`` (splits, edges, sampling), ``evaluation``,
``views`` (serving tables), ``profiling`` and ``labelling`` (planting faults
into existing readings for recall tests).
"""
