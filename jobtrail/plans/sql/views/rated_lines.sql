-- The log lines with their severity.
-- uses: log_events
SELECT *,
    CASE
        WHEN regexp_matches(line, '(?i)\[(error|critical|fatal)\]') THEN 'error'
        WHEN regexp_matches(line, '(?i)\[warn(ing)?\]') THEN 'warn'
        WHEN starts_with(line, 'Traceback (most recent call last):') THEN 'error'
        WHEN regexp_matches(line, '^[A-Z][A-Za-z0-9_]*(Error|Exception):') THEN 'error'
        WHEN regexp_matches(line, '^[A-Z][A-Za-z0-9_]*Warning:') THEN 'warn'
        WHEN regexp_matches(line, '^[\s\v\pZ\x{FEFF}]*(ERROR|CRITICAL|FATAL)[\s\v\pZ\x{FEFF}:]') THEN 'error'
        WHEN regexp_matches(line, '^[\s\v\pZ\x{FEFF}]*WARN(ING)?[\s\v\pZ\x{FEFF}:]') THEN 'warn'
    END AS severity
FROM log_events
WHERE NOT eos
