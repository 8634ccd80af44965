-- The KPI targets in whole percent and the pay per bonus parcel.
SELECT * FROM (VALUES
    ('SASC KPI', 50, 50),
    ('Vendor return KPI', 95, 50),
    ('COD', 50, 70),
    ('Prepaid', 85, 50),
    ('Open Runsheet', 98, 50)
) AS t(kpi, target_pct, unit_pay)
