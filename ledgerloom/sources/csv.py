"""Headered CSV sources and sinks with declared types.

Writing keeps text exactly: RFC-4180 quoting (a quote is doubled), no
trimming of leading or trailing spaces, line breaks inside quoted values,
ISO dates, ISO timestamps with offset and microseconds, ``true``/``false``
flags and plain-text decimals.  Only an empty field is NULL; an empty string
is written quoted and read back as an empty string.

Typed reading validates instead of guessing: the header must name the
declared columns in declared order, and a value that does not parse as its
type fails the job with an error naming the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
FILE_ROWS = 500_000  # one task reads a whole file, as quoted values may hold line breaks
_CORRUPT = "_malformed_record"
# On read, a quoted empty field ("") is first parsed to this marker and then
# turned into the empty string: Spark would otherwise map it to NULL, like an
# unquoted empty field.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a headered CSV folder.

    By default an existing folder is an error; ``mode="overwrite"`` replaces
    it, for callers that own the folder.
    """
    (df.write.mode(mode).options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").option("maxRecordsPerFile", FILE_ROWS).csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema, failing on any mismatch.

    The header is checked against the schema's names and order (Spark's
    header check, which names the file).  Values are parsed permissively into
    a side column so that a bad value can be reported with its file path;
    any such row raises when the result is evaluated.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType(), True)])
    df = (spark.read.options(**_COMMON).option("emptyValue", _EMPTY_MARK)
          .option("enforceSchema", "false").option("multiLine", "true")
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .schema(with_corrupt).csv(path))
    bad = F.col(_CORRUPT).isNotNull()
    # A filter (unlike a dropped column) cannot be pruned away by the optimizer.
    # The check reads every declared column: the CSV parser only parses the
    # columns a plan reads, so a bad value elsewhere would go unnoticed.
    parsed = F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]))
    failure = F.raise_error(F.concat(
        F.lit("malformed CSV value in file "), F.col("_metadata.file_path"), F.lit(": "),
        F.substring(F.col(_CORRUPT), 1, 200), F.lit(" parsed as "), F.substring(parsed, 1, 200)))
    checked = df.where(F.when(bad, failure).isNull())
    return checked.select(*[_unmark(f) for f in schema.fields])


def _unmark(f: T.StructField):
    c = F.col(f.name)
    if isinstance(f.dataType, T.StringType):
        return F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c).alias(f.name)
    return c


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV folder of unknown layout, inferring column types."""
    df = (spark.read.options(**_COMMON).option("emptyValue", _EMPTY_MARK).option("multiLine", "true")
          .option("inferSchema", "true").option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return df.select(*[_unmark(f) for f in df.schema.fields])
