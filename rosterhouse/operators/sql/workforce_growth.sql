-- workforce_growth: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT y.year, count(fx.employee_id) AS hires,
       CAST(sum(count(fx.employee_id)) OVER (ORDER BY y.year) AS BIGINT) AS cumulative_hires,
       count(fx.employee_id) - lag(count(fx.employee_id)) OVER (ORDER BY y.year) AS yoy_change,
       (count(fx.employee_id) - lag(count(fx.employee_id)) OVER (ORDER BY y.year)) * 100.0
         / nullif(lag(count(fx.employee_id)) OVER (ORDER BY y.year), 0) AS yoy_pct
FROM (SELECT DISTINCT year FROM dim_date) y LEFT JOIN fx ON fx.year = y.year GROUP BY y.year ORDER BY y.year
