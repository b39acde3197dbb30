-- Team metrics per match from enriched events, for DuckDB; expects the view clean_events.
-- Doubles are exact decimal sums rounded half away from zero.
WITH enriched AS (
  SELECT e.*, COALESCE(t.coach, 'unknown') AS coach, COALESCE(t.tactical_style, 'unknown') AS tactical_style
  FROM clean_events e
  LEFT JOIN team_profiles t ON t.team = e.team
  LEFT JOIN player_profiles p ON p.player = e.player AND p.team = e.team
)
SELECT match_id, team, coach, tactical_style,
  count(*)::BIGINT AS total_events,
  sum(is_pass)::BIGINT AS passes, sum(is_successful_pass)::BIGINT AS successful_passes,
  sum(is_shot)::BIGINT AS shots, sum(is_goal)::BIGINT AS goals,
  round(sum(COALESCE(shot_xg, 0)::DECIMAL(24, 12)), 3)::DOUBLE AS xg_total,
  sum(is_foul_committed)::BIGINT AS fouls_committed, sum(is_foul_won)::BIGINT AS fouls_won,
  sum(is_ball_recovery)::BIGINT AS ball_recoveries, sum(is_pressure)::BIGINT AS pressures,
  sum(is_interception)::BIGINT AS interceptions, sum(is_clearance)::BIGINT AS clearances,
  sum(is_carry)::BIGINT AS carries, sum(is_dribble)::BIGINT AS dribbles,
  sum(is_successful_dribble)::BIGINT AS successful_dribbles,
  sum(is_final_third_event)::BIGINT AS final_third_events,
  sum(is_attacking_third_entry)::BIGINT AS attacking_third_entries,
  round(sum(x::DECIMAL(24, 12)) / count(x), 2)::DOUBLE AS avg_event_x,
  round(sum(event_value::DECIMAL(24, 12)), 3)::DOUBLE AS event_value_total,
  round(sum(COALESCE(obv_total_net, 0)::DECIMAL(24, 12)), 3)::DOUBLE AS obv_total_net,
  CASE WHEN sum(is_pass) = 0 THEN 0.0
       ELSE round(sum(is_successful_pass)::DECIMAL(38, 10) * 100 / sum(is_pass), 2)::DOUBLE END AS pass_success_rate
FROM enriched
GROUP BY match_id, team, coach, tactical_style
