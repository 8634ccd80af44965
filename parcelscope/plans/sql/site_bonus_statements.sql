-- The parcels behind every ledger row that pays, with what each earned.
-- uses: arrival_facts, delivery_facts, bonus_ledger
WITH counted AS (
    SELECT 'SASC KPI' AS kpi, site_name AS site, arrival_date AS kpi_date, waybill FROM arrival_facts
    WHERE wrong_sorting_flag = 0 AND pickupsite_flag = 0 AND shipment_type = 'STANDARD' AND parcel_type = 'Prepaid' AND sasc = 1
    UNION ALL
    SELECT 'Vendor return KPI', site_name, arrival_date, waybill FROM arrival_facts
    WHERE sender_flag = 0 AND signed_time IS NULL AND shipment_type = 'STANDARD' AND parcel_type = 'Prepaid' AND ontime_return = 1
    UNION ALL
    SELECT parcel_type, site, delivery_date, waybill FROM delivery_facts WHERE shipment_type = 'STANDARD' AND cr = 1
    UNION ALL
    SELECT 'Open Runsheet', site, delivery_date, waybill FROM delivery_facts
    WHERE shipment_type = 'STANDARD' AND parcel_type = 'Prepaid' AND cr = 1
)
SELECT CAST(date_trunc('month', c.kpi_date) AS DATE) AS month, c.site, c.kpi, c.kpi_date, c.waybill, COUNT(*) AS volume,
       COUNT(*) * CASE WHEN c.kpi = 'COD' THEN 70 ELSE 50 END AS payable
FROM counted c JOIN bonus_ledger l ON l.kpi = c.kpi AND l.site = c.site AND l.kpi_date = c.kpi_date AND l.payable > 0
GROUP BY c.kpi, c.site, c.kpi_date, c.waybill
