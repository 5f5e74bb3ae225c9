-- Rows, repeated keys and affected rows per table.
SELECT
    table_name,
    (SELECT count(*) FROM required_values AS v WHERE v.table_name = t.table_name) AS n_rows,
    count(repeats.n_rows) AS n_repeated_keys,
    coalesce(sum(repeats.n_rows), 0)::BIGINT AS n_rows_affected
FROM required_schema AS t
LEFT JOIN repeated_keys AS repeats USING (table_name)
GROUP BY t.table_name
