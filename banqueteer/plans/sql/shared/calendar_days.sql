-- One row per event of a known hotel and per day its valid range covers.
SELECT e.*, unnest(generate_series(e.start_date, e.end_date, INTERVAL 1 DAY))::DATE AS event_date
FROM demand_events e
WHERE e.hotel_id IN (SELECT id FROM hotels) AND e.start_date <= e.end_date
