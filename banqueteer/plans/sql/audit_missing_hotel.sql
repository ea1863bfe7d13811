SELECT 'A2_events_missing_hotel' AS section, id, event_code, event_name, start_date, end_date
FROM demand_events WHERE hotel_id IS NULL
