-- salary_by_tenure_band: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT b.tenure_band, b.band_order, count(fx.employee_id) AS headcount,
       sum(fx.salary)::DOUBLE / nullif(count(fx.salary), 0) AS avg_salary
FROM (VALUES ('<2', 1, NULL, 2.0), ('2-5', 2, 2.0, 5.0), ('5-10', 3, 5.0, 10.0), ('10-15', 4, 10.0, 15.0),
             ('15+', 5, 15.0, NULL)) b(tenure_band, band_order, lo, hi)
LEFT JOIN fx ON (b.lo IS NULL OR fx.tenure_years >= b.lo) AND (b.hi IS NULL OR fx.tenure_years < b.hi)
GROUP BY b.tenure_band, b.band_order ORDER BY b.band_order
