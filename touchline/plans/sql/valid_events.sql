-- Valid events of the event topic, for DuckDB; expects the view clean_events.
SELECT event_id, match_id, event_index, period, minute, second, event_type, team, player, position, x, y, end_x, end_y
FROM clean_events
