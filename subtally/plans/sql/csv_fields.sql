-- One row per field of each readable CSV delivery; the spellings of "no value" are null.
WITH records AS (
    SELECT
        source,
        delivery_id,
        found,
        generate_subscripts(records, 1)::INT AS record_no,
        unnest(records) AS record
    FROM {{csv_deliveries}}
    WHERE readable
)
SELECT
    source,
    delivery_id,
    record_no,
    name,
    CASE
        WHEN sent NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN sent
    END AS text
FROM (SELECT *, unnest(found) AS name, unnest(record) AS sent FROM records)
