-- hires_over_time: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT m.year, m.month, count(fx.employee_id) AS hires
FROM (SELECT DISTINCT year, month FROM dim_date) m LEFT JOIN fx ON fx.year = m.year AND fx.month = m.month
GROUP BY m.year, m.month ORDER BY m.year, m.month
