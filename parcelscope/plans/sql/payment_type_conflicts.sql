-- Parcels whose arrival scan and cash-due record disagree on payment type.
SELECT DISTINCT a.waybill,
       CASE WHEN a.cod > 0 THEN 'COD' ELSE 'Prepaid' END AS arrival_type,
       CASE WHEN am.cod <= 0 THEN 'Prepaid' ELSE 'COD' END AS amount_type,
       am.cod AS amount_cod
FROM arrival a LEFT JOIN amount am ON am.waybill = a.waybill
WHERE (CASE WHEN a.cod > 0 THEN 'COD' ELSE 'Prepaid' END) <> (CASE WHEN am.cod <= 0 THEN 'Prepaid' ELSE 'COD' END)
