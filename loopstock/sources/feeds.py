"""Raw listing feeds: JSON (arrays or JSON Lines) and CSV.

Writers produce many files in parallel (one per task).  Readers always take
an explicit schema unless the job is schema inference itself, so columns keep
the crawler's order and a malformed record lands in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstock.schemas import CORRUPT_COLUMN, RAW_LISTING, RAW_LISTING_FEED
from loopstock.session import run_folder

# A JSON object without objects inside.  Braces in its strings do not count.
# The quantifiers never give back what they matched, so long texts are no problem.
FLAT_RECORD = r'\{(?:[^"{}]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+\}'

# CSV options that let every string survive a round trip.  A null is written
# as an unquoted empty field and an empty string as a quoted one ("").  On
# read the parser reports an unquoted empty field as its null marker, which is
# set to a text no real value takes, while "" stays an empty string.  Edge
# spaces are kept, quotes are doubled and line breaks stay inside quoted fields.
CSV_NULL_MARKER = "\u0000null\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
}


def write_json_feed(df: DataFrame, path: str) -> None:
    """Write rows as UTF-8 JSON Lines, one file per task, keeping null fields."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_json_feed(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    schema: T.StructType = RAW_LISTING_FEED,
) -> DataFrame:
    """Read a listing feed with an explicit schema.

    ``multiline=True`` reads files that each hold one JSON array (one row per
    element; a file that does not parse becomes one corrupt-record row).  Large
    arrays are split across tasks, see :func:`array_records`.
    ``multiline=False`` reads JSON Lines, which split across tasks.
    """
    options = {"mode": "PERMISSIVE"}
    if CORRUPT_COLUMN in schema.fieldNames():
        options["columnNameOfCorruptRecord"] = CORRUPT_COLUMN
    reader = spark.read.schema(schema).options(**options)
    if not multiline:
        return reader.json(path)
    records, whole = array_records(spark, path)
    parsed = F.from_json("record", schema, options).alias("r")
    rows = records.select(parsed, *[c for c in records.columns if c != "record"]).select("r.*", *[c for c in records.columns if c != "record"])
    if not whole:
        return rows
    rest = reader.option("multiLine", "true").json(path).filter(F.col("_metadata.file_path").isin(whole))
    return rows.unionByName(rest)


def array_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The records of JSON array files as text (``record``), and the files that must be parsed whole.

    A line break never stands inside a JSON string, so a file can be cut at
    any line, and each task finds the records in its own lines.  That holds for
    arrays of flat records that each stand within a line.  The text between the
    records of a file shows whether it is such an array; files with nested or
    broken records, or records over several lines, are left to Spark's parser.
    """
    lines = spark.read.text(path)
    between = F.regexp_replace("value", FLAT_RECORD, "")

    def count(text: str) -> F.Column:
        return F.sum(F.length(between) - F.length(F.replace(between, F.lit(text), F.lit(""))))

    files = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.bool_and(between.rlike(r"^[\s,\[\]]*$")).alias("flat"),
        count("[").alias("opened"),
        count("]").alias("closed"),
        count(",").alias("commas"),
        F.sum(F.regexp_count("value", F.lit(FLAT_RECORD))).alias("records"),
    )
    split = F.col("flat") & (F.col("opened") == 1) & (F.col("closed") == 1) & (F.col("commas") == F.greatest(F.col("records") - 1, F.lit(0)))
    whole = [r["file"] for r in files.filter(~split).select("file").collect()]
    if whole:
        lines = lines.filter(~F.col("_metadata.file_path").isin(whole))
    found = F.explode(F.regexp_extract_all("value", F.lit(FLAT_RECORD), F.lit(0))).alias("record")
    return lines.select(found, *[c for c in lines.columns if c != "value"]), whole


def infer_feed_schema(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The schema a feed yields when inferred over all its records.

    One row per top-level field: ``position`` (from 1, in the inferred order,
    which is ascending by name), ``column_name``, ``data_type`` in simple
    lower-case form and ``nullable``.  Inference runs as a Spark job over every
    record; only the resulting field list, one row per column, is built here.
    The records of large arrays are first written as lines, which split across tasks.
    """
    if multiline:
        records, whole = array_records(spark, path)
        if not whole:
            path, multiline = run_folder(spark, "feed-records"), False
            records.select("record").write.text(path)
    inferred = (
        spark.read.option("multiLine", "true" if multiline else "false")
        .option("samplingRatio", "1.0")
        .json(path)
        .schema
    )
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower(), bool(f.nullable))
        for i, f in enumerate(inferred.fields)
    ]
    schema = "position INT, column_name STRING, data_type STRING, nullable BOOLEAN"
    return spark.createDataFrame(rows, schema)


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write rows as a headed CSV feed, one file per task, lossless for any string."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_WRITE_OPTIONS.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType = RAW_LISTING) -> DataFrame:
    """Read a CSV feed written by :func:`write_csv_feed` with an explicit schema."""
    reader = spark.read.schema(schema)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)
