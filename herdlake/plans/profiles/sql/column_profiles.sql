-- Filled, missing and distinct values per column.
SELECT
    sheet,
    column_name,
    column_no,
    data_type,
    count(text_value) + count(number_value) AS n_filled,
    count(row_no) - count(text_value) - count(number_value) AS n_null,
    count(DISTINCT text_value) + count(DISTINCT number_value) AS n_distinct
FROM sheet_columns
LEFT JOIN sheet_cells USING (sheet, column_name)
GROUP BY ALL
