SELECT
    columns.*,
    count(cells.column_name) AS row_count,
    count(text) FILTER (data_type <> 'double' OR text NOT LIKE '%nan') AS non_null_count
FROM {{raw_columns}} AS columns
LEFT JOIN {{raw_cells}} AS cells USING (table_name, column_name)
GROUP BY ALL
