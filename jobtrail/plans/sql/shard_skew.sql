-- uses: log_events
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY events DESC, job_id)::INT AS pos, job_id, events, bytes,
    events / sum(events) OVER (PARTITION BY shard) AS job_share,
    sum(events) OVER (PARTITION BY shard) / sum(events) OVER () AS shard_share
FROM (SELECT shard, job_id, count(*) AS events, sum(strlen(data))::BIGINT AS bytes FROM log_events GROUP BY ALL)
QUALIFY pos <= 5
