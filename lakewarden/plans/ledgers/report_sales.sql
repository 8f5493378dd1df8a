SELECT row_number() OVER (ORDER BY sale_date DESC) AS position, * FROM daily_mart ORDER BY position
