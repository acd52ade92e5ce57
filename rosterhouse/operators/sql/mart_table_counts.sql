-- mart_table_counts: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT 'Dimensions' AS section, 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL
SELECT 'Dimensions' AS section, 'dim_department' AS table_name, (SELECT count(*) FROM dim_department) AS row_count
UNION ALL
SELECT 'Dimensions' AS section, 'dim_job_level' AS table_name, (SELECT count(*) FROM dim_job_level) AS row_count
UNION ALL
SELECT 'Dimensions' AS section, 'dim_location' AS table_name, (SELECT count(*) FROM dim_location) AS row_count
UNION ALL
SELECT 'Dimensions' AS section, 'dim_performance_rating' AS table_name, (SELECT count(*) FROM dim_performance_rating) AS row_count
UNION ALL
SELECT 'Dimensions' AS section, 'dim_status' AS table_name, (SELECT count(*) FROM dim_status) AS row_count
UNION ALL
SELECT 'Dimensions' AS section, 'dim_work_mode' AS table_name, (SELECT count(*) FROM dim_work_mode) AS row_count
UNION ALL
SELECT 'Dimensions' AS section, 'fact_employee' AS table_name, (SELECT count(*) FROM fact_employee) AS row_count
ORDER BY table_name
