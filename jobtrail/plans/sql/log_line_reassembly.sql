WITH characters AS (
    SELECT tail_id, seq, generate_subscripts(chars, 1) AS place, unnest(chars) AS c
    FROM (SELECT *, regexp_extract_all(text, '(?s).') AS chars FROM log_chunks)
), placed AS (
    SELECT *, unicode(c) IN (10, 11, 12, 13, 28, 29, 30, 133, 8232, 8233) AS breaks,
        count(*) FILTER (breaks) OVER (PARTITION BY tail_id ORDER BY seq, place) AS piece
    FROM characters
)
SELECT tail_id, row_number() OVER (PARTITION BY tail_id ORDER BY piece) AS line_no,
    string_agg(c, '' ORDER BY seq, place) AS raw_line, min(seq) AS first_seq, max(seq) AS last_seq
FROM placed
WHERE NOT breaks
GROUP BY tail_id, piece
