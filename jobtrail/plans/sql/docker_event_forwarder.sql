-- uses: docker_emissions
SELECT * EXCLUDE (feed, previous_status, event_time, arrival) FROM docker_emissions
