-- hires_by_department_year: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT year, department_name, count(*) AS hires,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY year) AS share_pct
FROM fx GROUP BY year, department_name ORDER BY year, department_name
