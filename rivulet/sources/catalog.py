"""Metastore catalogs: scanning a table by catalog, database and name, and
making the metastore's built-in functions callable in queries.

Authentication to a secured (Kerberos) cluster is a deployment setting:
``spark-submit --principal ... --keytab ...`` (or ``spark.kerberos.principal``
and ``spark.kerberos.keytab``) logs the application in before any of this
code runs. Nothing here reads or holds credentials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def use_catalog(spark: SparkSession, catalog: str | None, database: str) -> None:
    """Make ``catalog`` (when given) and ``database`` current."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    spark.catalog.setCurrentDatabase(database)


def scan_table(spark: SparkSession, database: str, table: str, catalog: str | None = None) -> DataFrame:
    """Select the catalog and database, then read ``table`` by name."""
    use_catalog(spark, catalog, database)
    return spark.table(table)


def hive_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


# Hive functions registered under their own names when the session has Hive
# support. Most Hive built-ins are already Spark built-ins of the same name;
# these are loaded from the Hive function library to make the module's own
# implementations callable.
HIVE_FUNCTIONS = {
    "hive_upper": "org.apache.hadoop.hive.ql.udf.generic.GenericUDFUpper",
    "hive_concat_ws": "org.apache.hadoop.hive.ql.udf.generic.GenericUDFConcatWS",
    "hive_nvl": "org.apache.hadoop.hive.ql.udf.generic.GenericUDFNvl",
}


def load_hive_functions(spark: SparkSession, functions: dict[str, str] | None = None) -> list[str]:
    """Register Hive function classes as temporary functions.

    Returns the registered names; an empty list when the session has no Hive
    support (the Spark built-ins of the same names remain available).
    """
    if not hive_enabled(spark):
        return []
    names = []
    for name, cls in (functions or HIVE_FUNCTIONS).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} AS '{cls}'")
        names.append(name)
    return names
