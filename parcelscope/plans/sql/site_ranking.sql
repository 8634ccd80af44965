-- Sites ranked within each month by total payable; ties share a rank.
-- uses: monthly_site_bonus
SELECT month, site, payable,
       CAST(1 + (SELECT COUNT(*) FROM monthly_site_bonus o WHERE o.month = m.month AND o.payable > m.payable)
            AS INTEGER) AS rank
FROM monthly_site_bonus m
