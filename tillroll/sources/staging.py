"""CSV hand-off between the cleaning job and the loader: header row, doubled quotes, strict read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.schemas import CLEAN_LINES

# Options shared by writer and reader so that every value survives the round trip:
# quotes inside values are doubled, white space is kept, timestamps keep microseconds, and
# NULL is written as \N so that it stays apart from the empty string (written as "").  A text that
# is itself \N, or that with more backslashes before it, gets one more backslash.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _replaced_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.regexp_replace(c, pattern, replacement) for c in texts})


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header and no index column, replacing earlier output."""
    marked = _replaced_texts(df, r"^(\\+N)$", r"\\$1")
    marked.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_sales_csv(spark: SparkSession, path: str, schema: StructType = CLEAN_LINES) -> DataFrame:
    """Read a CSV folder with a declared schema, failing on any malformed record.

    ``multiLine`` keeps values with embedded line breaks whole.
    """
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return _replaced_texts(rows, r"^\\(\\+N)$", "$1")
