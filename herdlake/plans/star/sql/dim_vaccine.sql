-- Every pair of a vaccine and a description.
SELECT DISTINCT vaccinecode AS vaccine_code, vaccine_description
FROM cleaned_schedule
WHERE vaccinecode IS NOT NULL
