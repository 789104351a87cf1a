-- needs:
SELECT raw AS raw_feeder_id,
       CASE WHEN raw IS NULL THEN NULL
            WHEN length(upper(trim(raw))) = 3 AND starts_with(upper(trim(raw)), 'F') THEN upper(trim(raw))
            ELSE printf('F%02d', CASE WHEN regexp_replace(upper(trim(raw)), '[^0-9]', '', 'g') = '' THEN 1
                                      ELSE CAST(regexp_replace(upper(trim(raw)), '[^0-9]', '', 'g') AS HUGEINT) END)
       END AS feeder_id
FROM (SELECT DISTINCT feeder_id AS raw FROM feeder_supply)
