SELECT * EXCLUDE (counted)
FROM {{keyed_rows}}
SEMI JOIN {{repeated_keys}} USING (table_name, key_column, key_value)
