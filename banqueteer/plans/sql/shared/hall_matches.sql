-- uses: latest_requests
-- Own-hotel halls with the exact style holding the party; else same-city halls of other hotels.
WITH r AS (
  SELECT q.request_id, h.id AS hotel_id, h.city, q.seating_style, q.pax
  FROM latest_requests q JOIN hotels h ON q.hotel_code = h.code
  WHERE q.seating_style IS NOT NULL AND q.pax IS NOT NULL
), l AS (SELECT DISTINCT * FROM halls WHERE capacity IS NOT NULL),
own AS (
  SELECT r.request_id, l.hall_id, l.hotel_id, l.outlet, l.capacity, false AS fallback
  FROM r JOIN l ON l.hotel_id = r.hotel_id AND l.seating_style = r.seating_style AND l.capacity >= r.pax
), other AS (
  SELECT r.request_id, l.hall_id, l.hotel_id, l.outlet, l.capacity, true AS fallback
  FROM r JOIN l ON l.seating_style = r.seating_style AND l.capacity >= r.pax AND l.hotel_id <> r.hotel_id
  JOIN hotels h2 ON h2.id = l.hotel_id AND h2.city = r.city
  WHERE r.city IS NOT NULL AND r.request_id NOT IN (SELECT request_id FROM own)
)
SELECT * FROM own UNION ALL SELECT * FROM other
