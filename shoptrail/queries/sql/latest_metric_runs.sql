SELECT row_number() OVER (ORDER BY run_time DESC, metric_history) AS position, *
FROM metric_history
QUALIFY position <= 50
