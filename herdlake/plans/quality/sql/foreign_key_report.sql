-- Orphan rows and keys per relationship.
WITH relationships AS (
    SELECT
        fact.table_name,
        parent.required[1] AS column_name,
        parent.table_name AS parent_table,
        list_position(fact.required, parent.required[1]) AS place
    FROM required_schema AS fact
    JOIN required_schema AS parent ON list_position(fact.required, parent.required[1]) > 1
),
orphans AS (
    SELECT table_name, column_name, child.cells[place] AS code
    FROM relationships
    JOIN required_values AS child USING (table_name)
    WHERE child.cells[place] IS NOT NULL AND NOT EXISTS (
        SELECT 1
        FROM required_values AS parent
        WHERE parent.table_name = parent_table AND parent.cells[1] = child.cells[place]
    )
)
SELECT
    table_name,
    column_name,
    parent_table,
    count(code) AS n_orphan_rows,
    count(DISTINCT code) AS n_orphan_keys
FROM relationships
LEFT JOIN orphans USING (table_name, column_name)
GROUP BY ALL
