-- The twenty worst-paid sites of each month, ties by site name.
-- uses: monthly_site_bonus
SELECT month, site, payable, CAST(position AS INTEGER) AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY payable ASC, site ASC) AS position
    FROM monthly_site_bonus
) WHERE position <= 20
