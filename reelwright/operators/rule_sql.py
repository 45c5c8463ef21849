"""Run an analyst's SQL read-only, as of a given time, to build an audience with one row per user."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_json, when

from reelwright.functions.json_text import json_object

COMMENT_PATTERN = r"--(?:\\\n|[^\r\n])*|/\*.*?\*/"
STRING = r"""\br'[^']*'|\br"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
NON_CODE_PATTERN = re.compile(
    rf"(?P<comment>{COMMENT_PATTERN})|(?P<string>{STRING})|`[^`]*`",
    re.DOTALL | re.IGNORECASE,
)
CURRENT_TIME_PATTERN = re.compile(
    r"(?<![\w.`])(?:(?P<date>curdate\s*\(\s*\)|current_date\b(?:\s*\(\s*\))?)"
    r"|now\s*\(\s*\)|current_timestamp\b(?:\s*\(\s*\))?)",
    re.IGNORECASE,
)
# Constructs that let a query execute external code: reflection, dynamic function names and script transforms.
UNSAFE_SQL_PATTERN = re.compile(
    r"\b(?:reflect|try_reflect|java_method|identifier)`?\s*\(|\busing\s*'",
    re.IGNORECASE,
)


class RuleError(ValueError):
    """Raised when a rule's SQL or its result does not define a valid audience."""


def prepare_query(sql_text: str, as_of: datetime) -> str:
    """Validate that the SQL is a single query, and pin its ``now()`` and ``current_date`` to ``as_of``."""
    masked_sql = NON_CODE_PATTERN.sub(_mask_non_code, sql_text).rstrip("; \t\r\n")
    if not re.match(r"\s*(?:select|with)\b", masked_sql, re.IGNORECASE):
        raise RuleError("The text must start with SELECT or WITH.")
    if ";" in masked_sql:
        raise RuleError("The text must be a single statement.")
    if UNSAFE_SQL_PATTERN.search(masked_sql):
        raise RuleError("The query may not call code outside Spark SQL.")
    as_of_utc = as_of.astimezone(UTC)
    query = sql_text[: len(masked_sql)]
    for match in reversed(list(CURRENT_TIME_PATTERN.finditer(masked_sql))):
        literal = (
            f"DATE '{as_of_utc.date()}'"
            if match["date"]
            else f"TIMESTAMP '{as_of_utc.isoformat()}'"
        )
        query = f"{query[: match.start()]}({literal}){query[match.end() :]}"
    return query


def run_query(spark: SparkSession, sql_text: str, as_of: datetime) -> DataFrame:
    """Run a rule's SQL against the session's views.

    ``DESCRIBE QUERY`` runs first because Spark's grammar accepts only a query there. This
    also rejects ``WITH ... INSERT``, which ``spark.sql`` would execute eagerly.
    """
    query = prepare_query(sql_text, as_of)
    spark.sql(f"DESCRIBE QUERY {query}")
    return spark.sql(query)


def extract_audience(result: DataFrame) -> DataFrame:
    """Deduplicate a query result by ``user_id``, cast to string.

    Each user gets their source row count and the context of one row, or null if that is not a JSON object.
    """
    column_types = {name.lower(): dtype for name, dtype in result.dtypes}
    if "user_id" not in column_types:
        raise RuleError("The query must return a user_id column.")
    context = col("context")
    return (
        result.select(
            col("user_id").cast("string").alias("user_id"),
            _context_as_string(column_types.get("context")).alias("context"),
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(count("*").alias("source_rows"), F.max(context).alias("context"))
        .withColumn("context", when(json_object(context).isNotNull(), context))
    )


def _context_as_string(dtype: str | None) -> Column:
    """Convert the context column to a string, or return null if the result has no such column."""
    if dtype is None:
        return lit(None).cast("string")
    return (
        to_json("context")
        if dtype.startswith(("struct", "map", "variant"))
        else col("context").cast("string")
    )


def _mask_non_code(found: re.Match) -> str:
    """Mask comments with spaces and string literals with quotes, so patterns match only code and offsets are preserved."""
    if found["string"]:
        return "'" * len(found[0])
    if not found["comment"]:
        return found[0].replace(";", "_")
    if found[0].startswith("/*") and "/*" in found[0][2:]:
        raise RuleError("Comments may not be nested.")
    return " " * len(found[0])
