-- The calls of the access log, once each.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(opened_at)) AS opened_at,
    make_timestamp(epoch_us(read_at)) AS read_at,
    make_timestamp(epoch_us(closed_at)) AS closed_at
)
FROM api_calls
