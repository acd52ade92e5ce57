-- rating_distribution_raw: expected result, in DuckDB SQL over the source tables.
WITH c AS (SELECT performance_rating, count(*) AS n FROM employee_records
           WHERE performance_rating IS NOT NULL GROUP BY performance_rating),
l AS (SELECT DISTINCT code, position FROM hr_reference_codes WHERE list_name = 'performance_rating'),
j AS (SELECT l.code AS performance_rating, l.position, c.n FROM l LEFT JOIN c ON c.performance_rating = l.code)
SELECT performance_rating, position, CAST(n AS BIGINT) AS count,
       round_even(n * 100.0 / (SELECT sum(n) FROM j), 1) AS pct
FROM j ORDER BY position
