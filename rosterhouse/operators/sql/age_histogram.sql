-- age_histogram: expected result, in DuckDB SQL over the source tables.
WITH v AS (SELECT CAST(age AS DOUBLE) AS v FROM employee_records WHERE age IS NOT NULL),
b0 AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
      FROM b0 WHERE lo IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 30 AS lower, lo + i * (hi - lo) / 30 AS upper
         FROM b, range(1, 30 + 1) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.v >= lower AND (v.v < upper OR (bin = 30 AND v.v <= upper))) AS count
FROM bins ORDER BY bin
