-- Every sequence of two or more scans that at least one percent of all parcels go through.
-- uses: parcel_tracking_history
WITH RECURSIVE journey AS (
    SELECT waybill, max(CASE WHEN event = 'returned' THEN 1 ELSE 0 END) AS returned,
           list(CASE WHEN event = 'issue' THEN 'issue: ' || lower(trim(regexp_replace(detail, '\s+', ' ', 'g'))) ELSE event END ORDER BY event_no) AS labels
    FROM parcel_tracking_history GROUP BY waybill
), distinct_journey AS (
    SELECT labels, COUNT(*) AS parcels, SUM(returned) AS returned FROM journey GROUP BY labels
), grown AS (
    SELECT labels, parcels, returned, CAST([] AS VARCHAR[]) AS pattern, CAST(0 AS BIGINT) AS place FROM distinct_journey
    UNION ALL
    SELECT labels, parcels, returned, list_append(pattern, following), place + list_position(labels[place + 1:], following)
    FROM (SELECT *, unnest(list_distinct(labels[place + 1:])) AS following FROM grown)
)
SELECT array_to_string(pattern, ' > ') AS pattern, CAST(len(pattern) AS INTEGER) AS labels,
       CAST(SUM(parcels) AS BIGINT) AS parcels, CAST(SUM(returned) AS BIGINT) AS returned
FROM grown WHERE len(pattern) > 1
GROUP BY grown.pattern HAVING 100 * SUM(parcels) >= (SELECT COUNT(*) FROM journey)
