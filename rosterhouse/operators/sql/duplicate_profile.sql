-- duplicate_profile: expected result, in DuckDB SQL over the source tables.
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_records)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT employee_id FROM employee_records)) AS duplicate_ids
FROM employee_records
