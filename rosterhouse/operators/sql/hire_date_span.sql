-- hire_date_span: expected result, in DuckDB SQL over the source tables.
SELECT min(CAST(hire_date AS DATE)) AS first_hire, max(CAST(hire_date AS DATE)) AS last_hire,
       CAST(year(max(CAST(hire_date AS DATE))) - year(min(CAST(hire_date AS DATE))) AS INTEGER) AS span_years
FROM employee_records
