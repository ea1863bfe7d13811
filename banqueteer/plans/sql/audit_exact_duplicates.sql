SELECT 'A5_events_exact_duplicates' AS section, hotel_id, event_name, start_date, end_date,
       COALESCE(upper(timing), '') AS timing_key, count(*)::BIGINT AS dup_count, min(id) AS sample_id
FROM demand_events
GROUP BY hotel_id, event_name, start_date, end_date, COALESCE(upper(timing), '')
HAVING count(*) > 1
