-- Match totals summed over team rows, for DuckDB; expects the view team_match_metrics.
-- The two doubles add the teams' already rounded values and round again half away from zero.
SELECT match_id,
  sum(total_events)::BIGINT AS events, sum(passes)::BIGINT AS passes,
  sum(successful_passes)::BIGINT AS successful_passes, sum(shots)::BIGINT AS shots, sum(goals)::BIGINT AS goals,
  round(sum(xg_total::DECIMAL(24, 12)), 3)::DOUBLE AS xg_total,
  sum(fouls_committed)::BIGINT AS fouls_committed, sum(ball_recoveries)::BIGINT AS ball_recoveries,
  sum(pressures)::BIGINT AS pressures,
  round(sum(obv_total_net::DECIMAL(24, 12)), 3)::DOUBLE AS obv_total_net
FROM team_match_metrics
GROUP BY match_id
