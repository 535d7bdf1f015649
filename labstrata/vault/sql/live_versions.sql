-- The last event of every live version.
SELECT * FROM ordered_events WHERE is_current = 1 AND is_current_state AND event_type <> 'Deleted'
