-- hiring_seasonality: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT CAST(q.quarter AS SMALLINT) AS quarter, count(fx.employee_id) AS hires,
       count(fx.employee_id) * 100.0 / nullif((SELECT count(*) FROM fact_employee), 0) AS share_pct
FROM range(1, 5) q(quarter) LEFT JOIN fx ON fx.quarter = q.quarter GROUP BY q.quarter ORDER BY q.quarter
