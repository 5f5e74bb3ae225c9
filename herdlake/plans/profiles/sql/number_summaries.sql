-- Summary statistics of the number columns.
SELECT
    sheet,
    column_name,
    count(number_value) AS n_values,
    avg(number_value) AS mean,
    stddev_samp(number_value) AS std,
    min(number_value) AS min_value,
    quantile_cont(number_value, 0.25) AS q1,
    quantile_cont(number_value, 0.5) AS median,
    quantile_cont(number_value, 0.75) AS q3,
    max(number_value) AS max_value
FROM sheet_columns
LEFT JOIN sheet_cells USING (sheet, column_name)
WHERE data_type = 'double'
GROUP BY ALL
