-- The reconciled series in its last year.
SELECT * FROM wuenic_frame QUALIFY year = max(year) OVER ()
