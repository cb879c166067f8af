-- uses: forwarded_logs
SELECT * EXCLUDE (runtime) FROM forwarded_logs WHERE runtime = 'docker'
