-- Everything that each subscription is sent, in order.
-- uses: calls, all_events, live_events
WITH seen AS (
    SELECT c.call_id, e.*
    FROM calls c JOIN all_events e USING (job_id)
    WHERE c.endpoint IN ('all', e.event_type) AND e.added_at <= c.read_at
), replayed AS (
    SELECT *, 1 AS section, event_time AS moment FROM seen WHERE is_report
    QUALIFY row_number() OVER (PARTITION BY call_id, job_type ORDER BY event_time DESC, entry_id) = 1
    UNION ALL
    SELECT *, 2, NULL FROM seen WHERE event_type = 'workflow' AND is_first
    UNION ALL
    SELECT *, 3, event_time FROM seen WHERE NOT eos
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY event_time DESC, entry_id DESC) <= 5000
), sent AS (
    FROM (FROM replayed UNION ALL SELECT *, 4, added_at FROM live_events)
    QUALIFY section < 4
        OR row_number() OVER (PARTITION BY call_id, event_id ORDER BY section, moment, event_type, entry_id) = 1
)
SELECT sent.*, endpoint, CASE section WHEN 4 THEN 'live' ELSE 'replay' END AS phase,
    row_number() OVER (PARTITION BY call_id ORDER BY section, moment, event_type, entry_id) AS pos
FROM sent JOIN calls USING (call_id)
