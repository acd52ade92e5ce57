-- age_distribution: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT CAST(floor(age / 5) * 5 AS INTEGER) AS age_band_start,
       CAST(CAST(floor(age / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(age / 5) * 5 + 4 AS INTEGER) AS VARCHAR) AS age_band,
       count(*) AS headcount FROM fx GROUP BY 1, 2 ORDER BY 1
