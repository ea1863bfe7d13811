-- Light clean-up: names and notes trimmed (blank to NULL), timing and adjust types upper-cased.
SELECT source_file, line_no, batch_id,
       NULLIF(trim(event_name, ' '), '') AS event_name,
       upper(trim(COALESCE(timing, ''), ' ')) AS timing,
       NULLIF(trim(notes, ' '), '') AS notes,
       upper(NULLIF(trim(fnb_adjust_type, ' '), '')) AS fnb_adjust_type,
       upper(NULLIF(trim(hall_adjust_type, ' '), '')) AS hall_adjust_type
FROM demand_staging
