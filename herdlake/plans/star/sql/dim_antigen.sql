-- Every pair of an antigen and a description.
SELECT DISTINCT antigen AS antigen_code, antigen_description
FROM cleaned_coverage
WHERE antigen IS NOT NULL
