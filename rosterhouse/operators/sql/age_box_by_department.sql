-- age_box_by_department: expected result, in DuckDB SQL over the source tables.
WITH v AS (SELECT department AS g, CAST(age AS DOUBLE) AS v FROM employee_records WHERE department IS NOT NULL AND age IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.g AS department, f.n, f.q1, f.median, f.q3,
       min(v.v) FILTER (WHERE v.v >= f.lf) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE v.v < f.lf OR v.v > f.uf) AS outliers,
       CAST(row_number() OVER (ORDER BY f.median, f.g) AS INTEGER) AS order_rank
FROM f JOIN v ON v.g = f.g
GROUP BY f.g, f.n, f.q1, f.median, f.q3 ORDER BY order_rank
