-- Pitch zone, event value and the eighteen flags of every valid event, for DuckDB; expects the view clean_events.
SELECT event_id, match_id, event_index, location_zone, event_value, is_pass, is_successful_pass, is_shot, is_goal,
  is_foul_committed, is_foul_won, is_ball_recovery, is_pressure, is_interception, is_clearance, is_carry, is_dribble,
  is_successful_dribble, is_duel, is_final_third_event, is_attacking_third_entry, is_shot_assist, is_goal_assist
FROM clean_events
