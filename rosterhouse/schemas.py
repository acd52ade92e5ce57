"""Schemas of the warehouse layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw landing layer, in delivery order: the extract files map fields by position.
RAW_FIELDS = [
    ("employee_id", T.StringType()),
    ("full_name", T.StringType()),
    ("department", T.StringType()),
    ("job_title", T.StringType()),
    ("hire_date", T.StringType()),
    ("performance_rating", T.StringType()),
    ("experience_years", T.IntegerType()),
    ("status", T.StringType()),
    ("work_mode", T.StringType()),
    ("salary", T.DecimalType(10, 2)),
    ("year", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("age", T.IntegerType()),
    ("job_level", T.StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_INT_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.IntegerType)]

CLEAN_FIELDS = [
    ("employee_id", T.StringType()),
    ("full_name", T.StringType()),
    ("department", T.StringType()),
    ("job_title", T.StringType()),
    ("hire_date", T.DateType()),
    ("hire_year", T.IntegerType()),
    ("performance_rating", T.StringType()),
    ("experience_years", T.IntegerType()),
    ("age", T.IntegerType()),
    ("salary", T.DoubleType()),
    ("was_exp_corrected", T.BooleanType()),
    ("was_salary_corrected", T.BooleanType()),
    ("was_age_corrected", T.BooleanType()),
    ("was_rating_imputed", T.BooleanType()),
    ("was_corrected", T.BooleanType()),
    ("correction_count", T.IntegerType()),
    ("tenure_years", T.DecimalType(5, 1)),
    ("status", T.StringType()),
    ("work_mode", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("job_level", T.StringType()),
    ("cleaned_at", T.TimestampType()),
]
CLEAN_COLUMNS = [name for name, _ in CLEAN_FIELDS]
CLEAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_FIELDS])

FACT_COLUMNS = [
    "employee_id", "department_key", "job_level_key", "location_key", "hire_date_key",
    "performance_rating_key", "status_key", "work_mode_key", "salary", "age",
    "experience_years", "tenure_years",
]

DIMENSION_TABLES = (
    "dim_date", "dim_department", "dim_job_level", "dim_location",
    "dim_performance_rating", "dim_status", "dim_work_mode",
)
MART_TABLES = DIMENSION_TABLES + ("fact_employee",)
