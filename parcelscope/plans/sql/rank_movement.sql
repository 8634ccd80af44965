-- Monthly rank next to the same site's rank in the previous calendar month.
-- uses: site_ranking
SELECT m.month, m.site, m.rank, p.rank AS prev_rank, CAST(p.rank - m.rank AS INTEGER) AS rank_change
FROM site_ranking m
LEFT JOIN site_ranking p ON p.site = m.site AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
