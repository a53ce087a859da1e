FROM ${export_full_issues} ORDER BY row_id LIMIT 100
