SELECT 'A4_events_timing_invalid' AS section, e.id, h.code AS hotel_code, e.event_code, e.timing, e.start_date
FROM demand_events e JOIN hotels h ON e.hotel_id = h.id
WHERE e.timing IS NOT NULL AND upper(e.timing) NOT IN ('BREAKFAST', 'DAY', 'EVENING')
