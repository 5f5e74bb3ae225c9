-- Nulls per required column.
SELECT
    table_name,
    required[place] AS column_name,
    count(cells) FILTER (cells[place] IS NULL) AS n_null
FROM (SELECT *, generate_subscripts(required, 1) AS place FROM required_schema)
LEFT JOIN required_values USING (table_name)
GROUP BY ALL
