-- SASC population on-time rate by ISO weekday of arrival and site type label.
-- uses: arrival_matches, arrival_facts
SELECT CASE WHEN m.site_key IS NULL THEN 'MISSING' WHEN m.site_type IS NULL THEN 'NONE' ELSE m.site_type END
           AS site_type,
       CAST(isodow(m.arrival_date) AS INTEGER) AS weekday,
       CAST(COUNT(*) AS BIGINT) AS arrivals,
       CAST(SUM(CASE
           WHEN m.site_type = 'D2' AND dayofweek(m.arrival_date) <> 6
                AND date_diff('day', m.arrival_date, m.signed_date) <= 1 THEN 1
           WHEN m.site_key = 'D2' AND dayofweek(m.arrival_date) = 6
                AND date_diff('day', m.arrival_date, m.signed_date) <= 2 THEN 1
           WHEN m.site_key <> 'D2' AND m.signed_date = m.arrival_date THEN 1
           ELSE 0 END) AS BIGINT) AS on_time,
       CAST(SUM(CASE
           WHEN m.site_type = 'D2' AND dayofweek(m.arrival_date) <> 6
                AND date_diff('day', m.arrival_date, m.signed_date) <= 1 THEN 1
           WHEN m.site_key = 'D2' AND dayofweek(m.arrival_date) = 6
                AND date_diff('day', m.arrival_date, m.signed_date) <= 2 THEN 1
           WHEN m.site_key <> 'D2' AND m.signed_date = m.arrival_date THEN 1
           ELSE 0 END) AS DOUBLE) / COUNT(*) AS rate
FROM arrival_matches m
WHERE coalesce(m.issue_type, '') <> 'Wrong Sorting'
  AND NOT (m.waybill LIKE '%E' OR m.waybill LIKE '%ES')
  AND NOT coalesce(m.site_name = m.pickup_site, false)
GROUP BY 1, 2
