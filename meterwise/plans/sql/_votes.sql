s1 AS (
  SELECT meter_id, avg(CASE WHEN soft_alert THEN 1.0 ELSE 0.0 END) >= 0.08 AS s1
  FROM alerts WHERE "timestamp" >= (SELECT max("timestamp") FROM alerts) - INTERVAL 21 DAY GROUP BY meter_id
),
s3 AS (
  SELECT f.meter_id, coalesce(b.n > 0, false) AS s3
  FROM first_feeder f LEFT JOIN (SELECT feeder_id, count(*) AS n FROM breaches GROUP BY feeder_id) b
    ON b.feeder_id = f.first_feeder
),
truth AS (
  SELECT r.meter_id,
         CASE WHEN m.mode_type IS NOT NULL THEN m.mode_type
              WHEN m.meter_id IS NOT NULL AND r.feeder_id IN (SELECT unnest(feeder_loss_feeders) FROM fault_cohorts) THEN 'FEEDER_LOSS'
              ELSE 'NORMAL' END AS truth
  FROM roster r LEFT JOIN (
    SELECT meter_id, arg_min(t, (-n, t)) AS mode_type
    FROM (SELECT meter_id, CASE WHEN anomaly_type <> 'NORMAL' THEN anomaly_type END AS t, count(*) AS n
          FROM readings GROUP BY ALL)
    GROUP BY meter_id
  ) m ON m.meter_id = r.meter_id
),
aligned AS (
  SELECT r.meter_id, coalesce(a.s1, false) AS s1, coalesce(p.longest_run >= 3, false) AS s2, coalesce(c.s3, false) AS s3
  FROM (SELECT DISTINCT meter_id FROM roster) r
  LEFT JOIN s1 a ON a.meter_id = r.meter_id
  LEFT JOIN peer_runs p ON p.meter_id = r.meter_id
  LEFT JOIN s3 c ON c.meter_id = r.meter_id
),
flags AS (
  SELECT meter_id,
         coalesce(stddev_samp(consumption_kwh) / greatest(avg(consumption_kwh), 0.001) > 0.55, false) AS volatile
  FROM filled GROUP BY meter_id
),
drops AS (
  SELECT meter_id, coalesce(avg(CASE WHEN rn > n - 1344 THEN consumption_kwh END)
                            < 0.65 * avg(CASE WHEN rn <= 1344 THEN consumption_kwh END), false) AS low_use
  FROM (SELECT meter_id, consumption_kwh, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp") AS rn,
               count(*) OVER (PARTITION BY meter_id) AS n FROM filled)
  GROUP BY meter_id
),
peers AS (
  SELECT o.meter_id, coalesce(o.own > 2.2 * coalesce(g.peer, o.own), false) AS high_vs_peer
  FROM (SELECT meter_id, avg(consumption_kwh) AS own FROM filled GROUP BY meter_id) o
  LEFT JOIN (SELECT meter_id, avg(gm) AS peer FROM (SELECT meter_id, locality, category, avg(consumption_kwh) AS gm
                                                    FROM filled GROUP BY ALL) GROUP BY meter_id) g ON g.meter_id = o.meter_id
),
verdicts AS (
  SELECT a.*, CAST(a.s1::INT + a.s2::INT + a.s3::INT AS INTEGER) AS stages,
         CASE WHEN a.s1::INT + a.s2::INT + a.s3::INT >= 2 THEN 'FLAGGED' ELSE 'NORMAL' END AS flag_status,
         CASE WHEN a.s3 AND (a.s1 OR a.s2) THEN 'FEEDER_LOSS'
              WHEN a.s2 AND coalesce(p.high_vs_peer, false) THEN 'PEER_DEVIATION'
              WHEN a.s1 AND coalesce(d.low_use, false) THEN 'THEFT'
              WHEN a.s1 AND coalesce(f.volatile, false) THEN 'TAMPERING'
              WHEN a.s3 THEN 'FEEDER_LOSS' WHEN a.s2 THEN 'PEER_DEVIATION' WHEN a.s1 THEN 'TAMPERING'
              ELSE 'NORMAL' END AS rule,
         CAST(least(greatest(35 * (a.s1::INT + a.s2::INT + a.s3::INT) + 25 * a.s1::INT + 25 * a.s2::INT + 15 * a.s3::INT, 0), 100) AS INTEGER) AS confidence_score
  FROM aligned a LEFT JOIN flags f ON f.meter_id = a.meter_id LEFT JOIN drops d ON d.meter_id = a.meter_id
  LEFT JOIN peers p ON p.meter_id = a.meter_id
)
