-- Rows read, refused and loaded per table.
WITH checked AS (
    SELECT
        table_name,
        list_count(cells) < len(cells)
            OR count(*) OVER (PARTITION BY table_name, cells[1]) > 1 AS refused
    FROM required_values
)
SELECT
    table_name,
    count(refused) AS rows_read,
    count(*) FILTER (refused) AS rows_refused,
    count(*) FILTER (NOT refused) AS rows_loaded
FROM required_schema
LEFT JOIN checked USING (table_name)
GROUP BY ALL
