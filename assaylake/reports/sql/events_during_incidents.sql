SELECT service, incident_start, incident_end,
       count(*) FILTER (ts >= incident_start) AS n_events,
       count(DISTINCT user_id) FILTER (ts >= incident_start) AS n_users,
       count(*) FILTER (ts >= incident_start AND event_type = 'purchase') AS n_purchases,
       count(*) FILTER (ts < incident_start AND event_type = 'purchase') AS n_purchases_before
FROM error_incidents
LEFT JOIN valid_events
    ON ts >= incident_start - (incident_end - incident_start) AND ts < incident_end
GROUP BY ALL
