-- The status events of both runtimes, numbered in order of arrival.
-- uses: docker_emissions, k8s_emissions
SELECT *, status NOT IN ('notStarted', 'started') AS terminal,
    row_number() OVER (ORDER BY arrival, source, seq, feed) AS number
FROM (FROM docker_emissions UNION ALL FROM k8s_emissions)
