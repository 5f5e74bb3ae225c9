-- The primary key values that more than one row holds.
SELECT table_name, cells[1] AS key_value, count(*) AS n_rows
FROM required_values
GROUP BY ALL
HAVING count(*) > 1
