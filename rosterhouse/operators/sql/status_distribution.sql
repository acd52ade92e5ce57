-- status_distribution: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT status_name, count(*) AS headcount, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM fx GROUP BY status_name ORDER BY status_name
