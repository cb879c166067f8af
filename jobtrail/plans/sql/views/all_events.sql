-- The events of the three streams.
-- uses: status_events, log_events, workflow_events
FROM status_events UNION ALL BY NAME FROM log_events UNION ALL BY NAME FROM workflow_events
