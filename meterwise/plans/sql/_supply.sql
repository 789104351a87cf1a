supply_norm AS (
  SELECT CASE WHEN feeder_id IS NULL THEN NULL
              WHEN length(upper(trim(feeder_id))) = 3 AND starts_with(upper(trim(feeder_id)), 'F') THEN upper(trim(feeder_id))
              ELSE printf('F%02d', CASE WHEN regexp_replace(upper(trim(feeder_id)), '[^0-9]', '', 'g') = '' THEN 1
                                        ELSE CAST(regexp_replace(upper(trim(feeder_id)), '[^0-9]', '', 'g') AS HUGEINT) END)
         END AS feeder_id,
         section_id, "timestamp",
         CASE WHEN isnan(total_kwh) THEN NULL ELSE total_kwh END AS total_kwh
  FROM feeder_supply
),
sections AS (
  SELECT feeder_id, section_id, "timestamp", max(total_kwh) AS section_kwh
  FROM supply_norm GROUP BY ALL
),
supply AS (
  SELECT feeder_id, "timestamp", sum(section_kwh) AS total_kwh, CAST(count(section_id) AS BIGINT) AS sections
  FROM sections GROUP BY ALL
)
