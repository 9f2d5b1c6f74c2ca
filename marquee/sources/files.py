"""File sinks and readers: tab-separated dumps, text lines, single CSV reports and nested Parquet.

Tab-separated dumps follow the catalogue's own format: one header line, no quoting, ``\\N`` for a missing
value, fields kept byte for byte (no trimming of outer spaces).  Compression is picked per file (gzip,
bzip2 or none); bzip2 input is splittable across tasks, gzip input is one task per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

_TSV_COMMON = {
    "sep": "\t",
    "quote": "",
    "escape": "",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store), via Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder, on whatever file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, itself only; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath().getName()) for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_tsv(df: DataFrame, path: str, header: bool = True, compression: str | None = None, mode: str = "error") -> None:
    """Write a tab-separated dump (optionally gzip or bzip2 compressed)."""
    writer = df.write.mode(mode).options(**_TSV_COMMON).option("header", str(header).lower())
    writer = writer.option("escapeQuotes", "false").option("quoteAll", "false")
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a tab-separated dump with a declared schema; a row that does not fit fails the job.

    Lines are split at every tab by Spark's text reader (compression chosen by file extension), so an
    empty field stays an empty string and only ``\\N`` means null.  A line with the wrong number of
    fields, or a value that does not cast to its column's type, raises.  With ``header`` the header line
    is dropped; it cannot be a data row, since its names do not cast to the dump's numeric columns.
    """
    names = schema.fieldNames()
    lines = spark.read.option("lineSep", "\n").text(path)
    if header:
        lines = lines.where(F.col("value") != F.lit("\t".join(names)))
    fields = F.split(F.col("value"), "\t", -1)
    checked = lines.where(
        F.assert_true(F.size(fields) == F.lit(len(names)), F.lit(f"row with other than {len(names)} fields")).isNull()
    ).select(fields.alias("__f"))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.col("__f")[i]
        text = F.when(raw != F.lit(NULL_TOKEN), raw)
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
            continue
        typed = text.try_cast(field.dataType)
        bad = text.isNotNull() & typed.isNull()
        cols.append(
            F.when(bad, F.raise_error(F.concat(F.lit(f"value does not fit {field.name}: "), text)))
            .otherwise(typed).cast(field.dataType).alias(field.name)
        )
    return checked.select(*cols)


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The column names in a dump's first line, which is all that the driver reads."""
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        raise ValueError(f"{path} holds no header line")
    return first["value"].split("\t")


def read_tsv_named_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump taking column names from its header line, every column as text (``\\N`` still null)."""
    return read_tsv(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in header_names(spark, path)]))


def read_tsv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dump's declared columns wherever its header line has them; columns that aren't declared are left out."""
    names = header_names(spark, path)
    if missing := set(schema.fieldNames()).difference(names):
        raise ValueError(f"{path}: the header lacks {', '.join(sorted(missing))}")
    stored = T.StructType([schema[n] if n in schema.fieldNames() else T.StructField(n, T.StringType()) for n in names])
    return read_tsv(spark, path, stored).select(schema.fieldNames())


def write_key_value_lines(df: DataFrame, path: str, key: str, value: str) -> None:
    """Headerless ``key<TAB>value`` lines; a null key or value is written ``\\N``.

    Rows keep the DataFrame's partition order, so a range-sorted input gives part files in key order.
    """
    line = F.concat_ws(
        "\t",
        F.coalesce(F.col(key).cast("string"), F.lit(NULL_TOKEN)),
        F.coalesce(F.col(value).cast("string"), F.lit(NULL_TOKEN)),
    )
    df.select(line.alias("value")).write.text(path)


def read_key_value_lines(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back, turning ``\\N`` into null."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split("value", "\t", 2)
    k = F.when(parts[0] != NULL_TOKEN, parts[0])
    v = F.when(parts[1] != NULL_TOKEN, parts[1])
    return lines.select(k.alias(key), v.cast(value_type).alias(value))


def write_single_csv(df: DataFrame, path: str, *order: Column) -> None:
    """One comma-separated part file with a header, its rows in the given order.  For small reports only.

    Quotes inside values are doubled, as standard CSV readers expect.
    """
    df.coalesce(1).sortWithinPartitions(*order).write.option("header", "true").option("nullValue", "").option("escape", '"').csv(path)
