-- Each correction's share of a site's change in pay: the change it makes when switched on,
-- averaged over all orders of switching on the four.
-- uses: arrival_matches, deduped_matches, bonus_ledger, bonus_ledger_deduped
WITH bit AS (SELECT unnest([0, 1]) AS b),
rule_set AS (
    SELECT w.b AS weekend, p.b AS pending, h.b AS hold, r.b AS repeats FROM bit w, bit p, bit h, bit r
), matched AS (
    SELECT 0 AS repeats, * FROM arrival_matches UNION ALL SELECT 1, * FROM deduped_matches
), scored AS (
    SELECT c.*, m.site_name AS site, m.arrival_date AS kpi_date,
           CASE WHEN m.cod > 0 THEN 0 ELSE 1 END AS prepaid,
           coalesce(m.issue_type, '') <> 'Wrong Sorting' AND NOT coalesce(m.site_name = m.pickup_site, false) AS in_sasc,
           m.signed_time IS NULL AND (c.hold = 1 OR NOT exempt) AS in_return,
           CASE WHEN c.weekend = 0 THEN CASE
                    WHEN m.site_type = 'D2' AND NOT saturday AND lag <= 1 THEN 1
                    WHEN m.site_key = 'D2' AND saturday AND lag <= 2 THEN 1
                    WHEN m.site_key <> 'D2' AND lag = 0 THEN 1 ELSE 0 END
                ELSE CASE
                    WHEN m.site_type = 'D2' AND lag <= CASE WHEN saturday THEN 2 ELSE 1 END THEN 1
                    WHEN m.site_key IS NOT NULL AND coalesce(m.site_type, '') <> 'D2' AND lag = 0 THEN 1 ELSE 0 END
           END AS sasc,
           CASE WHEN date_diff('day', m.arrival_date, m.return_date) <= CASE WHEN c.hold = 1 AND exempt THEN 30 ELSE 7 END THEN 1
                WHEN c.pending = 1 AND m.return_date IS NULL
                     AND date_diff('day', m.arrival_date, DATE '2023-07-31') <= CASE WHEN c.hold = 1 AND exempt THEN 30 ELSE 7 END THEN 1
                ELSE 0 END AS ontime
    FROM (SELECT *, date_diff('day', arrival_date, signed_date) AS lag, dayofweek(arrival_date) = 6 AS saturday,
                 coalesce(sender IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT'), false) AS exempt
          FROM matched WHERE NOT (waybill LIKE '%E' OR waybill LIKE '%ES')) m
    JOIN rule_set c ON c.repeats = m.repeats
), counts AS (
    SELECT weekend, pending, hold, repeats, site, kpi_date, 50 AS target_pct, SUM(sasc) AS hits, COUNT(*) AS total, SUM(sasc * prepaid) AS volume
    FROM scored WHERE in_sasc GROUP BY 1, 2, 3, 4, 5, 6
    UNION ALL
    SELECT weekend, pending, hold, repeats, site, kpi_date, 95, SUM(ontime), COUNT(*), SUM(ontime * prepaid)
    FROM scored WHERE in_return GROUP BY 1, 2, 3, 4, 5, 6
), paid AS (
    SELECT weekend, pending, hold, repeats, site, CASE WHEN 200 * hits >= (2 * target_pct - 1) * total THEN 50 * volume ELSE 0 END AS pay
    FROM counts
    UNION ALL
    SELECT c.weekend, c.pending, c.hold, c.repeats, l.site, coalesce(l.payable, 0)
    FROM (SELECT 0 AS repeats, * FROM bonus_ledger UNION ALL SELECT 1, * FROM bonus_ledger_deduped) l
    JOIN rule_set c ON c.repeats = l.repeats
    WHERE l.kpi IN ('COD', 'Prepaid', 'Open Runsheet')
), long AS (
    SELECT site, pay, weekend + pending + hold + repeats AS n_on,
           unnest(['weekend', 'pending', 'hold', 'repeats']) AS correction, unnest([weekend, pending, hold, repeats]) AS is_on
    FROM paid
)
SELECT site, correction,
       CAST(SUM(pay * CASE WHEN is_on = 1 THEN CASE n_on WHEN 2 THEN 2 WHEN 3 THEN 2 ELSE 6 END
                           ELSE CASE n_on WHEN 1 THEN -2 WHEN 2 THEN -2 ELSE -6 END END) AS DOUBLE) / 24 AS pay_share
FROM long GROUP BY site, correction
