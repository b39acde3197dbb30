-- The first record of every valid event and its number of copies, for DuckDB; expects the view clean_events.
SELECT topic, "partition", "offset", match_id, event_id, copies
FROM (
  SELECT *, count(*) OVER event AS copies,
         row_number() OVER (event ORDER BY record_time, topic, "partition", "offset") AS place
  FROM clean_events
  WINDOW event AS (PARTITION BY match_id, event_id,
                   CASE WHEN event_id = '' THEN topic || '/' || "partition" || '/' || "offset" END)
)
WHERE place = 1
