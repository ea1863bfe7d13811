SELECT 'A3_events_priority_out_of_bounds' AS section, e.id, h.code AS hotel_code, e.event_code, e.priority,
       e.priority_raw, e.start_date
FROM demand_events e JOIN hotels h ON e.hotel_id = h.id
WHERE e.priority IS NOT NULL AND (e.priority < 0 OR e.priority > 10)
