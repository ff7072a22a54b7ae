"""File sources and sinks: Parquet folders and headed CSV deliverables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.sources.storage import work_dir

# CSV options shared by reader and writer so a written file reads back to the
# same rows: NULL is an empty field, an empty string is a quoted empty field,
# NaN is the text NaN, and no whitespace is trimmed.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
}


_NEVER = "\u0000"


def read_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST"
) -> DataFrame:
    """Read headed CSV (a file or a folder of files) with a declared schema.

    Types come from ``schema``, never from inference, so identifiers with
    leading zeros stay text and a malformed value fails the read (``FAILFAST``)
    instead of turning silently into NULL. Columns are matched by position; the
    header line is skipped, never read as data.
    """
    reader = spark.read.schema(schema)
    for k, v in _CSV_OPTIONS.items():
        if k not in ("emptyValue", "nullValue"):
            reader = reader.option(k, v)
    # The parser already reads an unquoted empty field as NULL and a quoted one
    # as an empty string; a null token that never occurs keeps Spark from
    # turning the empty string into NULL as well.
    return (
        reader.option("nullValue", _NEVER)
        .option("emptyValue", "")
        .option("mode", mode)
        .csv(path)
    )


def read_csv_with_rejects(spark: SparkSession, path: str, columns: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Good rows of headed CSV, and its malformed lines as ``line`` and ``reason``.

    ``columns`` gives the type of each column that must be there; others are left out.
    A line is malformed when it has too few or too many fields, or a field that does
    not fit its type. All files of a folder need the same header.
    """
    header = spark.read.option("header", True).csv(path).columns
    if missing := [c for c in columns if c not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    reader = spark.read
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord="_line", enforceSchema=False)
    parsed = reader.schema(", ".join(f"`{c}` {columns.get(c, 'string')}" for c in header) + ", _line string").csv(path)
    # The files are parsed once, for good rows and malformed lines.
    kept = work_dir(spark, "parsed_csv")
    parsed.write.parquet(kept)
    read = spark.read.schema(parsed.schema).parquet(kept)
    texts = F.from_csv("_line", ", ".join(f"`{c}` string" for c in header) + ", _short string", {"columnNameOfCorruptRecord": "_short"})
    unfit = [F.when(F.col(c).isNull() & F.col("_texts")[c].isNotNull(), f"{c} is no {kind}") for c, kind in columns.items()]
    reason = F.when(F.col("_texts._short").isNotNull(), "wrong number of fields").otherwise(F.concat_ws(", ", *unfit))
    rejects = read.where("_line IS NOT NULL").withColumn("_texts", texts)
    return read.where("_line IS NULL").select(*columns), rejects.select(F.col("_line").alias("line"), reason.alias("reason"))


def write_csv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Write headed CSV files to ``path``, replacing earlier output there.

    ``header`` gives display labels for the columns (spaces and ``%`` are
    fine); no row index is written.
    """
    out = df.toDF(*header) if header else df
    writer = out.write.mode("overwrite")
    for k, v in _CSV_OPTIONS.items():
        if k != "emptyValue":
            writer = writer.option(k, v)
    writer.option("emptyValue", '""').csv(path)


def write_csv_export(df: DataFrame, path: str, labels: list[str]) -> None:
    write_csv(df, path, labels)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written export back by position with the export's own schema."""
    return read_csv(spark, path, schema)
