-- Gaussian density estimates, with every value evaluated at every grid point.
WITH cells AS (
    UNPIVOT (SELECT dtpcv3, mcv1, measles, pertussis FROM indicator_panel)
    ON COLUMNS(*) INTO NAME indicator VALUE value
),
spans AS (
    SELECT
        indicator,
        stddev_samp(value) * pow(count(*), -0.2) AS h,
        min(value) AS low,
        max(value) AS high,
        unnest(range(200))::INT AS grid_no
    FROM cells
    GROUP BY indicator
    HAVING count(DISTINCT value) > 1
),
grid AS (SELECT *, low - 3 * h + grid_no * (high - low + 6 * h) / 199 AS x FROM spans),
estimates AS (
    SELECT
        indicator,
        grid_no,
        x,
        avg(exp(-pow((x - value) / h, 2) / 2) / h) / sqrt(2 * pi()) AS density
    FROM grid
    JOIN cells USING (indicator)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-30, 0, density) AS density) FROM estimates
