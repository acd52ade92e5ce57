-- headcount_by_department: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT department_name, count(*) AS headcount, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM fx GROUP BY department_name ORDER BY department_name
