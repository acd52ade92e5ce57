-- describe_numeric: expected result, in DuckDB SQL over the source tables.
SELECT 'experience_years' AS column_name, count(experience_years) AS count,
       CAST(round_even(CAST(CAST((sum(experience_years)::DOUBLE / count(experience_years))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST((stddev_samp(experience_years::DOUBLE))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std,
       CAST(round_even(CAST(CAST((min(experience_years))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST((quantile_cont(experience_years::DOUBLE, 0.25))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q25,
       CAST(round_even(CAST(CAST((quantile_cont(experience_years::DOUBLE, 0.5))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median,
       CAST(round_even(CAST(CAST((quantile_cont(experience_years::DOUBLE, 0.75))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q75, CAST(round_even(CAST(CAST((max(experience_years))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max
FROM employee_records
UNION ALL
SELECT 'salary' AS column_name, count(salary) AS count,
       CAST(round_even(CAST(CAST((sum(salary)::DOUBLE / count(salary))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST((stddev_samp(salary::DOUBLE))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std,
       CAST(round_even(CAST(CAST((min(salary))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST((quantile_cont(salary::DOUBLE, 0.25))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q25,
       CAST(round_even(CAST(CAST((quantile_cont(salary::DOUBLE, 0.5))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median,
       CAST(round_even(CAST(CAST((quantile_cont(salary::DOUBLE, 0.75))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q75, CAST(round_even(CAST(CAST((max(salary))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max
FROM employee_records
UNION ALL
SELECT 'year' AS column_name, count(year) AS count,
       CAST(round_even(CAST(CAST((sum(year)::DOUBLE / count(year))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST((stddev_samp(year::DOUBLE))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std,
       CAST(round_even(CAST(CAST((min(year))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST((quantile_cont(year::DOUBLE, 0.25))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q25,
       CAST(round_even(CAST(CAST((quantile_cont(year::DOUBLE, 0.5))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median,
       CAST(round_even(CAST(CAST((quantile_cont(year::DOUBLE, 0.75))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q75, CAST(round_even(CAST(CAST((max(year))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max
FROM employee_records
UNION ALL
SELECT 'age' AS column_name, count(age) AS count,
       CAST(round_even(CAST(CAST((sum(age)::DOUBLE / count(age))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST((stddev_samp(age::DOUBLE))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std,
       CAST(round_even(CAST(CAST((min(age))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST((quantile_cont(age::DOUBLE, 0.25))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q25,
       CAST(round_even(CAST(CAST((quantile_cont(age::DOUBLE, 0.5))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median,
       CAST(round_even(CAST(CAST((quantile_cont(age::DOUBLE, 0.75))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS q75, CAST(round_even(CAST(CAST((max(age))::DOUBLE AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max
FROM employee_records
