"""DuckDB SQL stating the expected result of the jobs, one file per job, named for what it computes."""
