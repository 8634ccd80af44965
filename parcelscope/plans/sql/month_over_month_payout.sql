-- Monthly payable next to the same site's previous calendar month.
-- uses: monthly_site_bonus
SELECT m.month, m.site, m.payable, p.payable AS prev_payable, CAST(m.payable - p.payable AS BIGINT) AS change
FROM monthly_site_bonus m
LEFT JOIN monthly_site_bonus p ON p.site = m.site AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
