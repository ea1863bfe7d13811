-- uses: calendar_days
SELECT hotel_id, event_date,
       count(DISTINCT fnb_adjust_type) > 1 AS fnb_conflict, count(DISTINCT hall_adjust_type) > 1 AS hall_conflict
FROM calendar_days
GROUP BY hotel_id, event_date
HAVING count(DISTINCT fnb_adjust_type) > 1 OR count(DISTINCT hall_adjust_type) > 1
