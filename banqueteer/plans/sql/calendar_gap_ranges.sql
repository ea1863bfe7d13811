-- uses: calendar_horizon
-- Horizon dates of each hotel with no calendar row, grouped into runs over the dense date grid.
WITH grid AS (
  SELECT h.id AS hotel_id, unnest(generate_series(DATE '2026-01-01', DATE '2026-01-01' + INTERVAL 730 DAY, INTERVAL 1 DAY))::DATE AS d
  FROM (SELECT DISTINCT id FROM hotels) h
), missing AS (
  SELECT g.* FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM calendar_horizon c WHERE c.hotel_id = g.hotel_id AND c.event_date = g.d)
), runs AS (
  SELECT *, d - (row_number() OVER (PARTITION BY hotel_id ORDER BY d))::INTEGER AS grp FROM missing
)
SELECT hotel_id, min(d) AS gap_start, max(d) AS gap_end, (max(d) - min(d) + 1)::INTEGER AS days
FROM runs GROUP BY hotel_id, grp
