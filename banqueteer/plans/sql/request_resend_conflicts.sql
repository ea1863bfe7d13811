-- Request ids sent more than once whose copies disagree on a quoting field (NULL against a value counts).
WITH f AS (
  SELECT request_id, count(*) AS copies,
         count(DISTINCT hotel_code) + max((hotel_code IS NULL)::INT) AS hotel_code,
         count(DISTINCT organizer_id) + max((organizer_id IS NULL)::INT) AS organizer_id,
         count(DISTINCT request_date) + max((request_date IS NULL)::INT) AS request_date,
         count(DISTINCT event_date) + max((event_date IS NULL)::INT) AS event_date,
         count(DISTINCT seating_style) + max((seating_style IS NULL)::INT) AS seating_style,
         count(DISTINCT pax) + max((pax IS NULL)::INT) AS pax,
         count(DISTINCT meal_period) + max((meal_period IS NULL)::INT) AS meal_period,
         count(DISTINCT package) + max((package IS NULL)::INT) AS package,
         count(DISTINCT fnb_base) + max((fnb_base IS NULL)::INT) AS fnb_base,
         count(DISTINCT hall_base) + max((hall_base IS NULL)::INT) AS hall_base,
         count(DISTINCT discount_pct) + max((discount_pct IS NULL)::INT) AS discount_pct
  FROM booking_requests GROUP BY request_id HAVING count(*) > 1
), c AS (
  SELECT request_id, copies::BIGINT AS copies, list_filter([
    CASE WHEN hotel_code > 1 THEN 'hotel_code' END, CASE WHEN organizer_id > 1 THEN 'organizer_id' END,
    CASE WHEN request_date > 1 THEN 'request_date' END, CASE WHEN event_date > 1 THEN 'event_date' END,
    CASE WHEN seating_style > 1 THEN 'seating_style' END, CASE WHEN pax > 1 THEN 'pax' END,
    CASE WHEN meal_period > 1 THEN 'meal_period' END, CASE WHEN package > 1 THEN 'package' END,
    CASE WHEN fnb_base > 1 THEN 'fnb_base' END, CASE WHEN hall_base > 1 THEN 'hall_base' END,
    CASE WHEN discount_pct > 1 THEN 'discount_pct' END], lambda x: x IS NOT NULL) AS fields_changed
  FROM f
)
SELECT * FROM c WHERE len(fields_changed) > 0
