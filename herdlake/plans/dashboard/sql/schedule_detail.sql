-- The schedule with country and vaccine names.
SELECT
    schedule_id,
    country_code,
    country_name,
    who_region,
    year,
    vaccine_code,
    (
        SELECT min(vaccine_description)
        FROM dim_vaccine
        WHERE dim_vaccine.vaccine_code = entries.vaccine_code
    ) AS vaccine_description,
    schedule_rounds,
    target_pop,
    target_pop_description,
    age_administered
FROM fact_vaccine_schedule AS entries
LEFT JOIN dim_country USING (country_code)
