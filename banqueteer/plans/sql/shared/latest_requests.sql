-- One row per request_id: the copy with the latest ingested_at, ties broken by the largest row.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC, received_at DESC NULLS LAST,
    hotel_code DESC NULLS LAST, organizer_id DESC NULLS LAST, request_date DESC NULLS LAST, event_date DESC NULLS LAST,
    seating_style DESC NULLS LAST, pax DESC NULLS LAST, meal_period DESC NULLS LAST, package DESC NULLS LAST,
    fnb_base DESC NULLS LAST, hall_base DESC NULLS LAST, discount_pct DESC NULLS LAST, notes DESC NULLS LAST,
    outcome DESC NULLS LAST) AS rn
  FROM booking_requests
) WHERE rn = 1
