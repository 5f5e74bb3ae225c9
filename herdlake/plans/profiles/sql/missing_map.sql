-- The share of missing cells per column in a hundred bands of rows.
WITH banded AS (
    SELECT
        *,
        100 * (row_number() OVER (same_column ORDER BY row_no) - 1)
            // count(*) OVER same_column AS band
    FROM sheet_cells
    WHERE sheet IN ('coverage', 'incidence', 'cases')
    WINDOW same_column AS (PARTITION BY sheet, column_name)
)
SELECT
    sheet,
    band::INT AS band,
    column_name,
    count(*) AS n_rows,
    avg((text_value IS NULL AND number_value IS NULL)::INT) AS null_share
FROM banded
GROUP BY ALL
