-- uses: latest_requests
SELECT q.request_id, (q.event_date - q.request_date)::INTEGER AS days_to_event, w.window_code
FROM latest_requests q
LEFT JOIN sla_windows w ON (q.event_date - q.request_date) BETWEEN w.min_days AND w.max_days
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY w.min_days, w.max_days, w.window_code) = 1
