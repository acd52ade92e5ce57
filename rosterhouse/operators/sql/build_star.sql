-- build_star: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT * FROM fact_employee
