-- level_work_mode_matrix: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT l.job_level_name, w.work_mode_name, count(fx.employee_id) AS headcount
FROM dim_job_level l CROSS JOIN dim_work_mode w
LEFT JOIN fx ON fx.job_level_name = l.job_level_name AND fx.work_mode_name = w.work_mode_name
GROUP BY l.job_level_name, w.work_mode_name ORDER BY 1, 2
