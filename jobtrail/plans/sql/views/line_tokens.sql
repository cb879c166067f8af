-- Every token of every log line, with its place from 0.
-- uses: log_events
SELECT entry_id, job_id, is_first, lower(unnest(tokens)) AS term, generate_subscripts(tokens, 1)::INT - 1 AS place
FROM (SELECT *, regexp_extract_all(line, '[\pL\pN]+') AS tokens FROM log_events WHERE NOT eos)
