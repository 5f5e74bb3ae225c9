-- Every cell of every raw sheet.
SELECT 'coverage' AS sheet, row_no, column_name, text_value
FROM raw_coverage UNPIVOT INCLUDE NULLS (
    text_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, target_number, doses, coverage)))
)
UNION ALL BY NAME
SELECT 'coverage' AS sheet, row_no, column_name, if(isnan(number), NULL, number) AS number_value
FROM raw_coverage UNPIVOT INCLUDE NULLS (number FOR column_name IN (target_number, doses, coverage))
UNION ALL BY NAME
SELECT 'incidence' AS sheet, row_no, column_name, text_value
FROM raw_incidence UNPIVOT INCLUDE NULLS (
    text_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, incidence_rate)))
)
UNION ALL BY NAME
SELECT 'incidence' AS sheet, row_no, column_name, if(isnan(number), NULL, number) AS number_value
FROM raw_incidence UNPIVOT INCLUDE NULLS (number FOR column_name IN (incidence_rate))
UNION ALL BY NAME
SELECT 'cases' AS sheet, row_no, column_name, text_value
FROM raw_cases UNPIVOT INCLUDE NULLS (
    text_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, cases)))
)
UNION ALL BY NAME
SELECT 'cases' AS sheet, row_no, column_name, if(isnan(number), NULL, number) AS number_value
FROM raw_cases UNPIVOT INCLUDE NULLS (number FOR column_name IN (cases))
UNION ALL BY NAME
SELECT 'introduction' AS sheet, row_no, column_name, text_value
FROM raw_introduction UNPIVOT INCLUDE NULLS (
    text_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no)))
)
UNION ALL BY NAME
SELECT 'schedule' AS sheet, row_no, column_name, text_value
FROM raw_schedule UNPIVOT INCLUDE NULLS (
    text_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, schedulerounds)))
)
UNION ALL BY NAME
SELECT 'schedule' AS sheet, row_no, column_name, if(isnan(number), NULL, number) AS number_value
FROM raw_schedule UNPIVOT INCLUDE NULLS (number FOR column_name IN (schedulerounds))
