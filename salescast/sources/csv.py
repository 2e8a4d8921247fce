"""CSV out and back in without losing a value.

Free text may hold commas, quotes, line breaks, surrounding white space and
non-ASCII letters, and NULL must stay distinct from the empty string. The
options below make Spark's CSV writer and reader agree on all of that:
quotes are doubled (RFC 4180), white space is kept, records may span lines,
and timestamps keep microseconds and their UTC offset.

NULL against empty text: the writer puts NULL as an unquoted empty field and
the empty string as ``""``. The reader's CSV parser hands back its
``nullValue`` setting for an unquoted empty field only; setting that to a
control character (which a value would have to equal exactly) brings the
two cases back apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# What the reader returns for an unquoted empty field, i.e. for a NULL written by write_csv.
UNQUOTED_EMPTY = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write ``df`` as headed CSV files to a new folder ``path``."""
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("errorifexists").options(
        quoteAll="false", escapeQuotes="true", nullValue="", emptyValue='""', **CSV_OPTIONS
    )
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files with a declared schema (no inference pass).

    An unquoted empty field reads as NULL and a quoted one (``""``) as the
    empty string, mirroring how ``write_csv`` wrote them; a text value made
    of exactly one NUL character is the one value that cannot round trip.
    Without line breaks in texts, ``multi_line=False`` lets Spark split files.
    """
    return (
        spark.read.schema(schema)
        .options(multiLine=str(multi_line).lower(), mode="FAILFAST", enforceSchema="false", nullValue=UNQUOTED_EMPTY,
                 emptyValue="", **CSV_OPTIONS)
        .csv(path)
    )
