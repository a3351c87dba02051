SELECT table_name, key_column, key_value, count(*) AS occurrences
FROM {{keyed_rows}}
WHERE counted
GROUP BY table_name, key_column, key_value
HAVING occurrences > if(key_column = 'customer_uuid', 2, 1)
