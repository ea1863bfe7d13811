-- uses: calendar_refresh
-- Calendar days from 2026-01-01 to 2026-01-01 + 730 days, with hotel code, name and city.
SELECT c.hotel_id, c.event_date, h.code AS hotel_code, h.name AS hotel_name, h.city,
       c.demand_tier, c.is_blackout, c.fnb_adjust_type, c.fnb_adjust_value, c.hall_adjust_type, c.hall_adjust_value,
       c.allow_bot_discount, c.source_codes
FROM calendar_refresh c JOIN hotels h ON c.hotel_id = h.id
WHERE c.event_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-01' + INTERVAL 730 DAY
