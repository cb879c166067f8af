-- uses: line_tokens
SELECT term, entry_id, job_id, list(place ORDER BY place) AS positions FROM line_tokens WHERE is_first GROUP BY ALL
