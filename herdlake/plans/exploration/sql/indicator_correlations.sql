-- The correlation of every ordered pair of panel columns.
WITH names AS (
    SELECT ['year', 'dtpcv3', 'mcv1', 'bcg', 'hepb3', 'pertussis', 'measles', 'diphtheria'] AS names
),
grid AS (
    SELECT x_name, unnest(names) AS y_name FROM (SELECT unnest(names) AS x_name, names FROM names)
),
cells AS (
    UNPIVOT (SELECT year AS period, * REPLACE (year::DOUBLE AS year) FROM indicator_panel)
    ON COLUMNS(* EXCLUDE (country_code, period))
),
pairs AS (
    SELECT a.name AS x_name, b.name AS y_name, a.value AS x, b.value AS y
    FROM cells AS a
    JOIN cells AS b USING (country_code, period)
)
SELECT
    x_name,
    y_name,
    count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM grid
LEFT JOIN pairs USING (x_name, y_name)
GROUP BY ALL
