-- uses: indexed_phrase_search, log_events
SELECT phrase, entry_id, job_id, job_type, event_time, line, hits
FROM indexed_phrase_search JOIN log_events USING (entry_id, job_id)
