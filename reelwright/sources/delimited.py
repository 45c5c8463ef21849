"""Read and write headerless CSV in a lossless dialect that preserves all characters and microsecond precision."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.session import configure

RAW_RECORD = "raw_record"
# RFC 4180 quoting. The line separator is set explicitly to preserve carriage returns inside values.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable (one task per file), so keep them small.
RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a directory that must not already exist."""
    df.write.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with an explicit schema; ``raw_record`` holds the raw text of malformed records."""
    reader = configure(spark).read.options(
        **CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord=RAW_RECORD
    )
    return reader.schema(f"{schema}, {RAW_RECORD} STRING").csv(path)
