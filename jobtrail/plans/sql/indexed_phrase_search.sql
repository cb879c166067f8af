-- uses: line_tokens
WITH runs_of_tokens AS (
    SELECT entry_id, job_id, unnest([
        term,
        term || ' ' || lead(term) OVER along,
        term || ' ' || lead(term) OVER along || ' ' || lead(term, 2) OVER along
    ]) AS phrase
    FROM line_tokens
    WHERE is_first
    WINDOW along AS (PARTITION BY entry_id ORDER BY place)
)
SELECT phrase, entry_id, job_id, count(*)::INT AS hits
FROM runs_of_tokens
WHERE phrase IN ('cache miss', 'timeout', 'scratch space gone', 'größe der maske')
GROUP BY ALL
