-- Trailing seven-day standard collection rate per site.
-- uses: delivery_facts
WITH daily AS (
    SELECT site, delivery_date AS day, COUNT(*) AS attempts, SUM(cr) AS collected
    FROM delivery_facts WHERE shipment_type = 'STANDARD' GROUP BY 1, 2
)
SELECT d.site, d.day,
       CAST(SUM(e.attempts) AS BIGINT) AS window_attempts,
       CAST(SUM(e.collected) AS BIGINT) AS window_collected,
       CAST(SUM(e.collected) AS DOUBLE) / SUM(e.attempts) AS rate7
FROM daily d JOIN daily e ON e.site = d.site AND e.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY 1, 2
