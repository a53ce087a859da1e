SELECT row_number() OVER (ORDER BY run_time DESC NULLS LAST, alert_id DESC) AS position, *
FROM alert_history
QUALIFY position <= 50
