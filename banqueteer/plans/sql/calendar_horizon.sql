-- uses: calendar_horizon
SELECT * FROM calendar_horizon
