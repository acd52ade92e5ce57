-- conflicting_employee_ids: expected result, in DuckDB SQL over the source tables.
WITH d AS (SELECT *, count(*) AS copies FROM employee_records GROUP BY ALL)
SELECT employee_id, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS versions
FROM d WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) >= 2 ORDER BY employee_id
