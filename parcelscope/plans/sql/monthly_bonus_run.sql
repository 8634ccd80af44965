-- Ranked monthly totals with membership of the top and bottom twenty.
-- uses: site_ranking, top_sites, bottom_sites
SELECT r.month, r.site, r.payable, r.rank,
       EXISTS (SELECT 1 FROM top_sites t WHERE t.month = r.month AND t.site = r.site) AS in_top20,
       EXISTS (SELECT 1 FROM bottom_sites b WHERE b.month = r.month AND b.site = r.site) AS in_bottom20
FROM site_ranking r
