-- Schedule entries, numbered in file order.
SELECT
    row_number() OVER (ORDER BY row_no) AS schedule_id,
    iso_3_code AS country_code,
    year,
    vaccinecode AS vaccine_code,
    schedulerounds AS schedule_rounds,
    targetpop AS target_pop,
    targetpop_description AS target_pop_description,
    geoarea,
    ageadministered AS age_administered,
    sourcecomment AS source_comment
FROM cleaned_schedule
