-- The pending status and log rows with what is known of their entries.
-- uses: checked_entries, all_events
SELECT p.*, c.entry_id IS NULL AS gone, c.valid, e.event_id, e.job_id, e.job_type, e.eos
FROM pending_entries p
LEFT JOIN checked_entries c ON c.event_type = p.event_type AND c.entry_id = p.entry_id
LEFT JOIN all_events e ON e.event_type = p.event_type AND e.entry_id = p.entry_id
WHERE p.event_type IN ('status', 'logs')
