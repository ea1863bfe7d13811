-- uses: calendar_refresh
-- Runs of consecutive HIGH days: a day starts a run when the day before is not a HIGH day of the hotel.
WITH high AS (SELECT hotel_id, event_date, is_blackout FROM calendar_refresh WHERE demand_tier = 'HIGH'),
starts AS (
  SELECT h.*, NOT EXISTS (SELECT 1 FROM high p WHERE p.hotel_id = h.hotel_id AND p.event_date = h.event_date - 1) AS is_start
  FROM high h
), g AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY hotel_id ORDER BY event_date) AS grp FROM starts
)
SELECT hotel_id, min(event_date) AS streak_start, max(event_date) AS streak_end, count(*)::INTEGER AS days,
       (count(*) FILTER (WHERE is_blackout))::INTEGER AS blackout_days
FROM g GROUP BY hotel_id, grp
