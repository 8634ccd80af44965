-- Standard prepaid parcels collected per site and day.
-- uses: delivery_facts
SELECT site, delivery_date, CAST(SUM(cr) AS BIGINT) AS prepaid_collected
FROM delivery_facts
WHERE parcel_type = 'Prepaid' AND shipment_type = 'STANDARD'
GROUP BY site, delivery_date
