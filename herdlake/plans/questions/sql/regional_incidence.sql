-- Mean incidence per region and disease.
SELECT
    who_region,
    disease_code,
    round(avg(incidence_rate) + sign(avg(incidence_rate)) * 1e-9, 3) AS avg_incidence
FROM fact_incidence
JOIN dim_country USING (country_code)
GROUP BY ALL
