"""Folders of headerless CSV or JSON-lines files, read with declared schemas.

CSV follows RFC 4180 quoting: a field may be wrapped in double quotes, inner
quotes are doubled, and quoted fields may hold commas and line breaks. Nothing
is trimmed. A malformed line fails the job (``FAILFAST``) instead of being
silently dropped or nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.scan import Running, running_aggregates

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Writing: quote only where needed, double inner quotes, keep edge spaces.
CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def check_every_line(spark: SparkSession) -> None:
    """Make this session parse all of every CSV line.

    By default, a pushed-down filter and unread columns let the reader skip
    lines or fields that are malformed, and the job would not fail on them.
    """
    spark.conf.set("spark.sql.csv.filterPushdown.enabled", "false")
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of every CSV file of ``path`` as text, one row each; files of any
    size are read by many tasks.

    A line break ends a record unless it stands in quotes, that is, after an odd
    number of quotes. So a first pass counts the quotes of each block of a file, and
    what stands before a block tells whether it begins inside a field. Only lines of
    files that have records over several lines are sorted, and only the lines of
    such records are put together.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", CSV_OPTIONS["lineSep"]).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"))
    by_file = Window.partitionBy("file")
    earlier = by_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.sum("quotes").alias("n"), F.max(F.col("quotes") % 2).alias("odd"))
              .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.max("odd").over(by_file).alias("spans")))
    lines = lines.join(blocks, ["file", "block"])

    above = Window.partitionBy("file", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.col("before") + F.coalesce(F.sum("quotes").over(above), F.lit(0))
    spread = lines.where("spans = 1").withColumn("inside", quotes % 2 == 1)
    alone = ~F.col("inside") & (F.col("quotes") % 2 == 0)
    pieces = spread.where(~alone).withColumn("start", F.when(~F.col("inside"), F.struct("block", "id")))
    pieces = running_aggregates(pieces, ["file"], ["block", "id"], F.col("block"), [Running("record", "max", "start")])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("block", "id", "value"))), lambda x: x["value"])
    joined = pieces.groupBy("file", "record").agg(F.array_join(in_order, CSV_OPTIONS["lineSep"]).alias("value"))
    return lines.where("spans = 0").select("value").union(spread.where(alone).select("value")).union(joined.select("value"))


def read_csv_folder(spark: SparkSession, path: str, schema: str | StructType,
                    empty_as_null: bool = True) -> DataFrame:
    """Every file of ``path`` as rows of ``schema`` (no header, no inference).

    The CSV reader turns an empty field into null. With ``empty_as_null``
    false, empty string fields read back as '' instead, for inputs whose
    fields are never null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = csv_records(spark, path).where("value <> ''")
    # As an array, the record is parsed with all its fields, whichever are used later.
    df = records.select(F.inline(F.array(F.from_csv("value", schema.toDDL(), CSV_OPTIONS))))
    if not empty_as_null:
        df = df.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) if t == "string" else F.col(n)
                         for n, t in df.dtypes])
    return df


def stream_csv_folder(spark: SparkSession, path: str, schema: str | StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files arriving in ``path`` as an unbounded stream of rows."""
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def write_csv_folder(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_json_folder(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_json_folder(df: DataFrame, path: str, mode: str = "append") -> None:
    """One JSON object per line, fields in schema order, null fields written
    as ``null``; several part files, one per partition."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def declare_table(spark: SparkSession, name: str, schema: str, path: str, fmt: str = "csv",
                  options: dict[str, str] | None = None) -> str:
    """Declare an external table ``name`` over the files at ``path`` in the
    session catalog (schema, format and path; no data is moved). Fails if a
    table of that name exists."""
    check_every_line(spark)
    opts = dict(CSV_OPTIONS if fmt == "csv" else {}, **(options or {}))
    spark.catalog.createTable(name, path=path, source=fmt,
                              schema=StructType.fromDDL(schema), **opts)
    return name


def insert_into(df: DataFrame, table: str) -> None:
    """Append ``df`` to a declared table, matching columns by position."""
    df.write.insertInto(table, overwrite=False)


def stream_into_table(stream: DataFrame, table: str, checkpoint: str):
    """A writer that appends a stream to a catalog table, exactly once per
    micro-batch (the table's file sink commit log)."""
    return stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).toTable(table)
