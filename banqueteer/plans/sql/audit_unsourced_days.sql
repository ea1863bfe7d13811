-- uses: calendar_horizon
SELECT 'B2_calendar_flagged_without_source' AS section, hotel_id, hotel_code, event_date, demand_tier, is_blackout
FROM calendar_horizon
WHERE (is_blackout OR demand_tier <> 'LOW') AND (source_codes IS NULL OR len(source_codes) = 0)
