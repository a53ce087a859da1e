CASE WHEN ${number:$1} IS NOT NULL THEN try_cast($1 AS DECIMAL(18, 4)) END
