WITH loads AS (SELECT delivery_date AS run_date FROM ${delivery_days})
FROM ${load_figures:delivery_date}
