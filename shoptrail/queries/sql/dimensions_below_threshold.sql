SELECT
    row_number() OVER (ORDER BY revenue_completeness_pct, dimension_type, dimension_value)
        AS position,
    *
FROM ${completeness_by_dimension}
WHERE revenue_completeness_pct < 95
