-- Runs of event numbers that no record of a match carries, for DuckDB.
WITH arrived AS (
  SELECT DISTINCT trim(j->>'$.match_id', ' ') AS match_id, (j->'$.index')::INT AS event_index
  FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM feed_records)
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.match_id') = 'VARCHAR' AND json_type(j, '$.index') IN ('BIGINT', 'UBIGINT')
), steps AS (
  SELECT match_id, event_index, lag(event_index, 1, 0) OVER (PARTITION BY match_id ORDER BY event_index) AS before
  FROM arrived
  WHERE match_id <> '' AND event_index >= 1
)
SELECT match_id, before + 1 AS first_index, event_index - 1 AS last_index, (event_index - before - 1)::BIGINT AS missing
FROM steps
WHERE event_index > before + 1
