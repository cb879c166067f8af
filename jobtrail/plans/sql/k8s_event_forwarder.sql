-- uses: k8s_emissions
SELECT * EXCLUDE (feed, event_time, arrival) FROM k8s_emissions
