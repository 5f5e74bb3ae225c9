-- Rows, columns and duplicate rows per sheet.
WITH contents AS (
    SELECT sheet, list((text_value, number_value) ORDER BY column_name) AS content
    FROM sheet_cells
    GROUP BY sheet, row_no
)
SELECT
    sheet,
    count(content) AS n_rows,
    n_columns,
    count(content) - count(DISTINCT content) AS n_duplicate_rows
FROM (SELECT sheet, count(*)::INT AS n_columns FROM sheet_columns GROUP BY sheet)
LEFT JOIN contents USING (sheet)
GROUP BY ALL
