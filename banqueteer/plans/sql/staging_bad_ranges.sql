-- uses: accepted_staging
-- Accepted rows whose start date lies after their end date.
SELECT source_file, line_no, batch_id, hotel_code, event_name, start_date, end_date
FROM accepted_staging
WHERE start_date > end_date
