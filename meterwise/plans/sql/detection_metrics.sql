-- needs: readings roster supply filled hourly alerts votes
SELECT tp / greatest(tp + fp, 1.0) AS precision, tp / greatest(tp + fn, 1.0) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1.0) AS f1, fp / greatest(fp + tn, 1.0) AS false_positive_rate
FROM (SELECT CAST(count(*) FILTER (WHERE NOT p AND NOT t) AS DOUBLE) AS tn, CAST(count(*) FILTER (WHERE p AND NOT t) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE NOT p AND t) AS DOUBLE) AS fn, CAST(count(*) FILTER (WHERE p AND t) AS DOUBLE) AS tp
      FROM (SELECT v.flag_status = 'FLAGGED' AND v.rule <> 'NORMAL' AS p, tr.truth <> 'NORMAL' AS t
            FROM verdicts v JOIN truth tr ON tr.meter_id = v.meter_id))
