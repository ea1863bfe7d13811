-- Every event, unknown hotels included, one row per covered day.
SELECT id, hotel_id, event_code, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS event_date, demand_tier
FROM demand_events WHERE start_date <= end_date
