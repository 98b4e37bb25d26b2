"""Run in its own process: a Hive-enabled session with an embedded metastore
in a scratch folder; store the employee table in a database, scan it by
catalog, database and name, and call Hive's own functions by name."""

import json
import os
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)




def main(data_dir: str, scratch: str) -> None:
    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.master("local[2]").appName("rivulet-hive")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.catalogImplementation", "hive")
             .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
             .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                     f"jdbc:derby:;databaseName={scratch}/metastore_db;create=true")
             .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    from rivulet.plans import employees
    from rivulet.tables import read_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS hr LOCATION '{scratch}/hr.db'")
    read_table(spark, data_dir, "employees").write.format("parquet").mode("overwrite").saveAsTable("hr.employees")
    scanned = employees.catalog_scan(spark, "hr", "employees", catalog="spark_catalog")
    from rivulet.sources.catalog import load_hive_functions

    loaded = load_hive_functions(spark)
    funcs = employees.with_metastore_functions(spark, spark.table("hr.employees"))
    print("RESULT " + json.dumps({
        "rows": scanned.count(),
        "loaded": loaded,
        "funcs": sorted([list(r) for r in funcs.collect()], key=lambda r: r[0]),
    }))


if __name__ == "__main__":
    main(sys.argv[1], sys.argv[2])
