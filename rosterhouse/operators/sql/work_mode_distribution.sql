-- work_mode_distribution: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT work_mode_name, count(*) AS headcount, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM fx GROUP BY work_mode_name ORDER BY work_mode_name
