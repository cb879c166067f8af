-- The log events of both runtimes, numbered in order of arrival.
-- uses: forwarded_logs
SELECT l.*, make_timestamp(epoch_us(received_at)) AS arrival, row_number() OVER (ORDER BY seq, eos, line_no) AS number
FROM forwarded_logs l JOIN log_chunks USING (seq)
