-- The first of two counts as a percentage of the second, rounded half up.
CAST((20000 * [$1][1] + [$1][2]) // nullif(2 * [$1][2], 0) * 0.01 AS DECIMAL(5, 2))
