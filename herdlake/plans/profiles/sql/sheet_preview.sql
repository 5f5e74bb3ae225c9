-- The cells of the first three rows of each sheet.
SELECT
    sheet,
    (dense_rank() OVER (PARTITION BY sheet ORDER BY row_no))::INT AS place,
    column_name,
    text_value,
    number_value
FROM sheet_cells
QUALIFY place <= 3
