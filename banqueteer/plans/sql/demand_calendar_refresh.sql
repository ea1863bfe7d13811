-- uses: calendar_refresh
SELECT * FROM calendar_refresh
