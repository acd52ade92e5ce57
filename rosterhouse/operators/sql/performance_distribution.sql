-- performance_distribution: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT performance_rating, rating_score, count(*) AS headcount,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM fx GROUP BY performance_rating, rating_score ORDER BY rating_score DESC, performance_rating
