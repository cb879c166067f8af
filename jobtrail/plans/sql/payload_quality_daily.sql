-- uses: checked_entries, all_events
SELECT event_type, c.added_at::DATE AS day, count(*) AS entries, count(*) FILTER (c.data IS NULL) AS missing,
    count(*) FILTER (c.data IS NOT NULL AND doc IS NULL) AS malformed,
    count(*) FILTER (doc IS NOT NULL AND NOT valid) AS off_schema,
    count(*) FILTER (NOT is_first) AS resent, count(*) FILTER (is_first) AS fresh
FROM checked_entries c LEFT JOIN all_events USING (event_type, entry_id)
GROUP BY ALL
