WITH chunks AS (
    SELECT *, regexp_split_to_array(text, '[\n\r\x0b\x0c\x1c-\x1e\x{85}\x{2028}\x{2029}]') AS parts,
        [part FOR part IN parts IF part <> ''] AS kept
    FROM log_chunks
), pieces AS (
    SELECT seq, generate_subscripts(kept, 1)::INT AS line_no, tail_id, received_at, unnest(kept) AS piece FROM chunks
), timed AS (
    SELECT *, split_part(piece, ' ', 1) AS head,
        CASE WHEN regexp_full_match(head,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(regexp_replace(head, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)))
        END AS stamp
    FROM pieces
)
SELECT seq, line_no, tail_id, stamp IS NOT NULL AS stamped,
    coalesce(stamp, make_timestamp(epoch_us(received_at))) AS event_time,
    CASE WHEN stamped THEN substr(piece, length(head) + 2) ELSE piece END AS line
FROM timed
