-- hires_by_location_year: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT year, country, city, count(*) AS hires FROM fx
GROUP BY year, country, city ORDER BY year, country, city
