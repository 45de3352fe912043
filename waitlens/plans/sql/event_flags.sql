-- with: obs zones clean ops cal flags
SELECT measurement_id, park_id, stored_event, calendar_event, has_stored, has_calendar, has_any
FROM flags
