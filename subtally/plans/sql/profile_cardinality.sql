SELECT
    table_name,
    column_name,
    count(DISTINCT if(data_type = 'double' AND text = '-0.0', '0.0', text))
        FILTER (data_type <> 'double' OR text NOT LIKE '%nan') AS distinct_count
FROM {{raw_columns}}
LEFT JOIN {{raw_cells}} USING (table_name, column_name)
WHERE table_name <> 'raw_rates'
GROUP BY ALL
