"""Registration of published warehouse tables in Spark's catalog.

Each layer becomes a schema (``<prefix>raw``, ``<prefix>clean``,
``<prefix>mart``) and each published table an external Parquet table with a
comment, pointing at the folder readers currently see. Re-registering after a
new publish moves the table to the new folder. ``ANALYZE TABLE`` can then
collect the optimizer's column statistics.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rosterhouse.sources.warehouse import Warehouse

# Comments recorded with each table in the catalog.
TABLE_COMMENTS = {
    "hr_employees_raw": "Typed employee records as delivered, one row per accepted extract record",
    "extract_file_report": "Per extract file: lines, records, bad records and whether it was accepted",
    "hr_employees": "Repaired employee records with audit flags and tenure, one row per raw row",
    "clean_layer_checks": "Labelled quality checks of the clean layer",
    "dim_date": "Calendar of every day from the first to the last hire date",
    "dim_department": "Department labels with surrogate keys",
    "dim_job_level": "Job level labels with surrogate keys",
    "dim_location": "Country and city pairs with surrogate keys",
    "dim_performance_rating": "Rating labels with surrogate keys and scores",
    "dim_status": "Employment status labels with surrogate keys",
    "dim_work_mode": "Work mode labels with surrogate keys",
    "fact_employee": "One row per published employee: dimension keys and measures",
    "mart_quarantine": "Raw rows kept out of the mart, with the first rule they break",
    "mart_column_statistics": "Row, NULL and distinct counts with min and max per mart column",
    "mart_checks": "Labelled validation checks of the mart",
}


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def register_published(spark: SparkSession, warehouse: Warehouse, prefix: str = "hr_",
                       analyze: bool = False) -> list[str]:
    """Creates or moves catalog tables for every currently published table; returns their names."""
    names = []
    for row in warehouse.published_counts().collect():
        layer, table = row["layer"], row["table_name"]
        current = warehouse.current(layer, table)
        schema = f"{prefix}{layer}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} "
                  f"LOCATION '{_quote(warehouse.root)}/_catalog/{schema}'")
        qualified = f"{schema}.{table}"
        comment = _quote(TABLE_COMMENTS.get(table, table))
        if spark.catalog.tableExists(qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_quote(current.path)}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{_quote(current.path)}' "
                      f"COMMENT '{comment}'")
        if analyze:
            spark.sql(f"ANALYZE TABLE {qualified} COMPUTE STATISTICS FOR ALL COLUMNS")
        names.append(qualified)
    return names
