-- Valid clean events of the event topic with their flags and value, for DuckDB.
-- A value that is not one JSON object has all fields null; a field of the wrong JSON type is null.
WITH decoded AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_time,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM feed_records
), typed AS (
  SELECT topic, "partition", "offset", record_time,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.match_id') = 'VARCHAR' THEN json_extract_string(j, '$.match_id') END AS match_id,
    CASE WHEN json_type(j, '$.index') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.index')::INT END AS event_index,
    CASE WHEN json_type(j, '$.period') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.period')::INT END AS period,
    CASE WHEN json_type(j, '$.minute') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.minute')::INT END AS minute,
    CASE WHEN json_type(j, '$.second') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.second')::INT END AS second,
    CASE WHEN json_type(j, '$.type.name') = 'VARCHAR' THEN json_extract_string(j, '$.type.name') END AS type_name,
    CASE WHEN json_type(j, '$.team.name') = 'VARCHAR' THEN json_extract_string(j, '$.team.name') END AS team_name,
    CASE WHEN json_type(j, '$.player.name') = 'VARCHAR' THEN json_extract_string(j, '$.player.name') END AS player_name,
    CASE WHEN json_type(j, '$.position.name') = 'VARCHAR' THEN json_extract_string(j, '$.position.name') END AS position_name,
    CASE WHEN json_type(j, '$.location[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.location[0]')::DOUBLE END AS x,
    CASE WHEN json_type(j, '$.location[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.location[1]')::DOUBLE END AS y,
    COALESCE(
      CASE WHEN json_type(j, '$.pass.end_location') = 'ARRAY' THEN json_extract(j, '$.pass.end_location') END,
      CASE WHEN json_type(j, '$.carry.end_location') = 'ARRAY' THEN json_extract(j, '$.carry.end_location') END,
      CASE WHEN json_type(j, '$.shot.end_location') = 'ARRAY' THEN json_extract(j, '$.shot.end_location') END
    ) AS end_location,
    CASE WHEN json_type(j, '$.pass.outcome.name') = 'VARCHAR' THEN json_extract_string(j, '$.pass.outcome.name') END AS pass_outcome_name,
    CASE WHEN json_type(j, '$.shot.outcome.name') = 'VARCHAR' THEN json_extract_string(j, '$.shot.outcome.name') END AS shot_outcome_name,
    CASE WHEN json_type(j, '$.dribble.outcome.name') = 'VARCHAR' THEN json_extract_string(j, '$.dribble.outcome.name') END AS dribble_outcome_name,
    CASE WHEN json_type(j, '$.pass.shot_assist') = 'BOOLEAN' THEN json_extract(j, '$.pass.shot_assist')::BOOLEAN END AS shot_assist,
    CASE WHEN json_type(j, '$.pass.goal_assist') = 'BOOLEAN' THEN json_extract(j, '$.pass.goal_assist')::BOOLEAN END AS goal_assist,
    CASE WHEN json_type(j, '$.shot.statsbomb_xg') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.shot.statsbomb_xg')::DOUBLE END AS shot_xg,
    CASE WHEN json_type(j, '$.obv_total_net') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.obv_total_net')::DOUBLE END AS obv_total_net
  FROM decoded
), clean AS (
  SELECT topic, "partition", "offset", record_time,
    trim(id, ' ') AS event_id, trim(match_id, ' ') AS match_id, event_index, period, minute, second,
    lower(trim(type_name, ' ')) AS event_type, trim(team_name, ' ') AS team,
    trim(player_name, ' ') AS player, trim(position_name, ' ') AS position, x, y,
    CASE WHEN json_type(end_location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(end_location, '$[0]')::DOUBLE END AS end_x,
    CASE WHEN json_type(end_location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(end_location, '$[1]')::DOUBLE END AS end_y,
    lower(trim(pass_outcome_name, ' ')) AS pass_outcome, lower(trim(shot_outcome_name, ' ')) AS shot_outcome,
    lower(trim(dribble_outcome_name, ' ')) AS dribble_outcome,
    COALESCE(shot_assist, false) AS pass_shot_assist, COALESCE(goal_assist, false) AS pass_goal_assist,
    shot_xg, obv_total_net
  FROM typed
)
SELECT *,
  CASE WHEN x IS NULL THEN 'unknown' WHEN x < 40 THEN 'defensive_third' WHEN x < 80 THEN 'middle_third' ELSE 'final_third' END AS location_zone,
  COALESCE(obv_total_net, shot_xg,
           CASE WHEN event_type = 'ball recovery' THEN 0.10 END,
           CASE WHEN event_type = 'interception' THEN 0.15 END,
           CASE WHEN event_type = 'foul committed' THEN -0.05 END, 0.0)::DOUBLE AS event_value,
  (event_type = 'pass')::INT AS is_pass,
  COALESCE(event_type = 'pass' AND pass_outcome IS NULL, false)::INT AS is_successful_pass,
  (event_type = 'shot')::INT AS is_shot,
  COALESCE((event_type = 'shot' AND shot_outcome = 'goal') OR event_type = 'own goal against', false)::INT AS is_goal,
  (event_type = 'foul committed')::INT AS is_foul_committed,
  (event_type = 'foul won')::INT AS is_foul_won,
  (event_type = 'ball recovery')::INT AS is_ball_recovery,
  (event_type = 'pressure')::INT AS is_pressure,
  (event_type = 'interception')::INT AS is_interception,
  (event_type = 'clearance')::INT AS is_clearance,
  (event_type = 'carry')::INT AS is_carry,
  (event_type = 'dribble')::INT AS is_dribble,
  COALESCE(event_type = 'dribble' AND dribble_outcome = 'complete', false)::INT AS is_successful_dribble,
  (event_type = 'duel')::INT AS is_duel,
  COALESCE(x >= 80, false)::INT AS is_final_third_event,
  COALESCE(event_type IN ('pass', 'carry') AND end_x >= 80, false)::INT AS is_attacking_third_entry,
  (event_type = 'pass' AND pass_shot_assist)::INT AS is_shot_assist,
  (event_type = 'pass' AND pass_goal_assist)::INT AS is_goal_assist
FROM clean
WHERE event_id IS NOT NULL AND match_id IS NOT NULL AND team IS NOT NULL AND event_type IS NOT NULL
  AND minute BETWEEN 0 AND 130
