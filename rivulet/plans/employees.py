"""Employee jobs: declared CSV source and sink tables, and catalog scans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.catalog import load_hive_functions, scan_table
from rivulet.sources.files import declare_table, insert_into, read_csv_folder

EMPLOYEE_SCHEMA = "emp_id BIGINT, name STRING, dept_id INT"


def dept_filter_csv(spark: SparkSession, source_dir: str, sink_dir: str, dept: int = 10,
                    source_table: str | None = None, sink_table: str | None = None) -> DataFrame:
    """Declare a CSV source table on ``source_dir`` and a CSV sink table of
    the same columns on ``sink_dir``, insert the employees of ``dept`` into the
    sink by column position, and return the sink folder read back.

    A null department never matches; a malformed line fails the job. Tables
    without a given name get a new one.
    """
    run = uuid.uuid4().hex
    source_table, sink_table = source_table or f"emp_source_{run}", sink_table or f"emp_sink_{run}"
    declare_table(spark, source_table, EMPLOYEE_SCHEMA, source_dir)
    declare_table(spark, sink_table, EMPLOYEE_SCHEMA, sink_dir)
    picked = spark.table(source_table).where(F.col("dept_id") == F.lit(dept))
    insert_into(picked, sink_table)
    return read_csv_folder(spark, sink_dir, EMPLOYEE_SCHEMA)


def catalog_scan(spark: SparkSession, database: str, table: str = "employees",
                 catalog: str | None = None) -> DataFrame:
    """Read ``table`` by name after making the catalog and database current."""
    return scan_table(spark, database, table, catalog).select("emp_id", "name", "dept_id")


def with_metastore_functions(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """Load the metastore's function module (when the session has one) and
    call metastore-compatible functions by name from SQL over ``employees``.

    ``nvl``, ``concat_ws``, ``upper`` and ``instr`` are metastore functions
    that Spark provides natively; with Hive support the module's own
    implementations are also registered and used.
    """
    loaded = load_hive_functions(spark)
    upper = "hive_upper" if "hive_upper" in loaded else "upper"
    nvl = "hive_nvl" if "hive_nvl" in loaded else "nvl"
    return spark.sql(
        f"SELECT emp_id, {upper}({nvl}(name, '')) AS name_upper, "
        f"{nvl}(dept_id, -1) AS dept_or_default, instr({nvl}(name, ''), ' ') AS first_space "
        "FROM {e}", e=employees)


METASTORE_FUNCTIONS_SQL = """
SELECT emp_id, upper(coalesce(name, '')) AS name_upper, coalesce(dept_id, -1) AS dept_or_default,
  instr(coalesce(name, ''), ' ') AS first_space FROM employees"""
def metastore_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metastore functions called by name over the employee table."""
    from rivulet.tables import read_table

    return with_metastore_functions(spark, read_table(spark, data_dir, "employees"))
