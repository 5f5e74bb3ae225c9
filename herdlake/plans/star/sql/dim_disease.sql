-- Every disease with its first description.
SELECT disease AS disease_code, disease_description
FROM (
    SELECT 1 AS priority, row_no, disease, disease_description FROM cleaned_incidence
    UNION ALL
    SELECT 2, row_no, disease, disease_description FROM cleaned_cases
)
WHERE disease IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY disease ORDER BY priority, row_no) = 1
