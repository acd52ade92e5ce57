-- kpi_overview: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20,2)) AS total_payroll,
       sum(salary)::DOUBLE / count(*) AS avg_salary, sum(tenure_years)::DOUBLE / count(*) AS avg_tenure,
       avg(age)::DOUBLE AS avg_age, avg(experience_years)::DOUBLE AS avg_experience,
       avg(rating_score)::DOUBLE AS avg_rating_score,
       count(*) FILTER (WHERE status_name = 'Active') * 100.0 / nullif(count(*), 0) AS active_pct FROM fx
