-- Clusters by the running-maximum sweep: an event starts a cluster when it starts after every earlier end.
WITH ev AS (
  SELECT id, hotel_id, start_date, end_date FROM demand_events WHERE hotel_id IS NOT NULL AND start_date <= end_date
), o AS (
  SELECT *, max(end_date) OVER (PARTITION BY hotel_id ORDER BY start_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ev
), g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_date > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY hotel_id ORDER BY start_date, id ROWS UNBOUNDED PRECEDING) AS grp
  FROM o
)
SELECT id, hotel_id, min(id) OVER w AS cluster_id, (count(*) OVER w)::BIGINT AS cluster_size,
       min(start_date) OVER w AS cluster_start, max(end_date) OVER w AS cluster_end
FROM g WINDOW w AS (PARTITION BY hotel_id, grp)
