-- Each event once per subscription that was open to it.
-- uses: calls, all_events
SELECT c.call_id, e.*
FROM calls c JOIN all_events e USING (job_id)
WHERE job_id <> '' AND c.endpoint IN ('all', e.event_type)
    AND e.added_at > c.opened_at AND (c.closed_at IS NULL OR e.added_at <= c.closed_at)
