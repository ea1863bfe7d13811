-- uses: calendar_horizon
SELECT 'B4_calendar_blackout_allows_discount' AS section, hotel_id, hotel_code, event_date, allow_bot_discount, source_codes
FROM calendar_horizon
WHERE is_blackout AND COALESCE(allow_bot_discount, true)
