-- Counts and the most frequent value of the text columns.
WITH frequencies AS (
    SELECT sheet, column_name, text_value, count(*) AS n
    FROM sheet_cells
    WHERE text_value IS NOT NULL
    GROUP BY ALL
)
SELECT
    sheet,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS n_values,
    count(n) AS n_distinct,
    first(text_value ORDER BY n DESC, text_value) AS top_value,
    max(n) AS top_count
FROM sheet_columns
LEFT JOIN frequencies USING (sheet, column_name)
WHERE data_type = 'string'
GROUP BY ALL
