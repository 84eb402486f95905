SELECT date_trunc('hour', fetched_at) AS hour, entity, count(*) AS responses,
       count(*) FILTER (status <> 200) AS failed, count(*) FILTER (status <> 200) / count(*) AS failure_rate
FROM api_pages GROUP BY ALL
