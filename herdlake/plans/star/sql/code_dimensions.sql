-- The three code dimensions, one under the other.
SELECT 'dim_antigen' AS table_name, antigen_code AS code, antigen_description AS description
FROM dim_antigen
UNION ALL
SELECT 'dim_disease', * FROM dim_disease
UNION ALL
SELECT 'dim_vaccine', * FROM dim_vaccine
