-- Shares of parcels still open, signed for and returned at each age, by site and payment type, on 2023-07-31.
WITH known AS (
    SELECT *, row_number() OVER (PARTITION BY waybill ORDER BY arrival_date DESC, arrival_time DESC, site_name DESC) AS k
    FROM arrival WHERE arrival_date <= DATE '2023-07-31'
), outcome AS (
    SELECT waybill, MIN(day) AS day, arg_min(kind, (day, kind)) AS kind FROM (
        SELECT waybill, scan_date AS day, 0 AS kind FROM signed_scans
        UNION ALL SELECT waybill, return_date, 1 FROM return_scans)
    WHERE day <= DATE '2023-07-31' GROUP BY waybill
), cases AS (
    SELECT l.site_name AS site,
           CASE WHEN EXISTS (SELECT 1 FROM known a WHERE a.waybill = l.waybill AND a.cod > 0) THEN 'COD' ELSE 'Prepaid' END AS parcel_type,
           greatest(0, date_diff('day', (SELECT MIN(arrival_date) FROM known a WHERE a.waybill = l.waybill AND a.site_name = l.site_name),
                                 coalesce(o.day, DATE '2023-07-31'))) AS age_days, o.kind
    FROM known l LEFT JOIN outcome o ON o.waybill = l.waybill WHERE l.k = 1
), ages AS (
    SELECT site, parcel_type, age_days, COUNT(*) AS cases, COUNT(*) FILTER (kind = 0) AS signed, COUNT(*) FILTER (kind = 1) AS returned
    FROM cases GROUP BY 1, 2, 3
), risk AS (
    SELECT a.*, (SELECT SUM(cases) FROM ages b WHERE b.site = a.site AND b.parcel_type = a.parcel_type AND b.age_days >= a.age_days) AS at_risk
    FROM ages a WHERE signed + returned > 0
), curve AS (
    SELECT a.*, coalesce((SELECT product(1 - (b.signed + b.returned) / b.at_risk) FROM risk b
                          WHERE b.site = a.site AND b.parcel_type = a.parcel_type AND b.age_days < a.age_days), 1.0) AS before
    FROM risk a
)
SELECT site, parcel_type, CAST(age_days AS INTEGER) AS age_days, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(signed AS BIGINT) AS signed, CAST(returned AS BIGINT) AS returned,
       before * (1 - (signed + returned) / at_risk) AS open_share,
       SUM(before * signed / at_risk) OVER w AS signed_share, SUM(before * returned / at_risk) OVER w AS returned_share
FROM curve WINDOW w AS (PARTITION BY site, parcel_type ORDER BY age_days)
