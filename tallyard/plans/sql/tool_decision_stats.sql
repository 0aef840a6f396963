SELECT tool_name, count(*) AS total_decisions, count(*) FILTER (decision = 'accept') AS accepts,
       count(*) FILTER (decision = 'reject') AS rejects
FROM tool_decisions
GROUP BY ALL
