-- Every pair of one known hotel's valid events whose closed ranges share a day (plain self-join).
SELECT 'A6_events_overlaps' AS section, a.hotel_id, h.code AS hotel_code, a.id AS event_id_a, b.id AS event_id_b,
       a.event_name AS event_a, b.event_name AS event_b, a.start_date AS a_start, a.end_date AS a_end,
       b.start_date AS b_start, b.end_date AS b_end
FROM demand_events a
JOIN demand_events b ON a.hotel_id = b.hotel_id AND a.id < b.id
JOIN hotels h ON h.id = a.hotel_id
WHERE a.start_date <= a.end_date AND b.start_date <= b.end_date
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date
