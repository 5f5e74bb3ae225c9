-- The columns of the raw sheets, with position and type.
SELECT
    sheet,
    column_name,
    list_position(names, column_name)::INT AS column_no,
    if(column_name IN (
        'target_number', 'doses', 'coverage', 'incidence_rate', 'cases', 'schedulerounds'
    ), 'double', 'string') AS data_type
FROM (VALUES
    ('coverage', [
        'geo_group', 'code', 'name', 'year', 'antigen', 'antigen_description',
        'coverage_category', 'coverage_category_description', 'target_number', 'doses',
        'coverage'
    ]),
    ('incidence', [
        'geo_group', 'code', 'name', 'year', 'disease', 'disease_description', 'denominator',
        'incidence_rate'
    ]),
    ('cases', [
        'geo_group', 'code', 'name', 'year', 'disease', 'disease_description', 'cases'
    ]),
    ('introduction', [
        'iso_3_code', 'countryname', 'who_region', 'year', 'description', 'intro'
    ]),
    ('schedule', [
        'iso_3_code', 'countryname', 'who_region', 'year', 'vaccinecode', 'vaccine_description',
        'schedulerounds', 'targetpop', 'targetpop_description', 'geoarea', 'ageadministered',
        'sourcecomment'
    ])
) AS declared (sheet, names), unnest(names) AS listed (column_name)
