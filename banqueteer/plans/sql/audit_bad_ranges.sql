SELECT 'A1_events_bad_ranges' AS section, e.id, e.hotel_id, h.code AS hotel_code, h.name AS hotel_name, h.city,
       e.event_code, e.event_name, e.start_date, e.end_date
FROM demand_events e JOIN hotels h ON e.hotel_id = h.id
WHERE e.start_date > e.end_date
