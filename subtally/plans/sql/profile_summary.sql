WITH numbers AS (
    SELECT
        table_name,
        column_name,
        CASE data_type
            WHEN 'double' THEN text::DOUBLE
            WHEN 'timestamp' THEN epoch(text::TIMESTAMPTZ)
        END AS number,
        if(isfinite(number), number, NULL) AS x
    FROM {{raw_columns}}
    LEFT JOIN {{raw_cells}} USING (table_name, column_name)
    WHERE data_type IN ('double', 'timestamp')
)
SELECT
    table_name,
    column_name,
    count(x) AS value_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_dev,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM numbers
GROUP BY ALL
