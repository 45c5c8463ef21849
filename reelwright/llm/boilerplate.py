"""Removal of boilerplate lines shared by many sites, such as cookie banners, menus and legal footers.

Boilerplate is identified by distinct site count, not frequency: a line repeated a million times on one
site is not boilerplate. Each line's site count is estimated with a HyperLogLog sketch. Spark merges the
sketches during aggregation, so even a hot key reaches its reducer as one small sketch per partition.
Exact counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    unhex,
    xxhash64,
)

from reelwright.llm.documents import text_hash, unpack_rows, pack_rows
from reelwright.llm.runtime import staged
from reelwright.llm.words import WHITE_SPACE
from reelwright.operators.keyed import null_safe_join
from reelwright.operators.skew import skew_join, materialize_with_size
from reelwright.session import materialize

DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class BoilerplateConfig:
    """Settings for boilerplate detection and removal.

    A line found on at least ``min_sites`` sites is boilerplate. With ``keep_first``, it is retained in all
    rows with the smallest id that contains it. A document that loses more than ``max_lost_fraction`` of its
    characters, and at least ``min_lost_chars``, is treated as a copy of the shared text rather than original
    content with a banner. Sketches have 2 ** ``sketch_bits`` registers, and estimates within
    ``standard_errors`` standard errors of the threshold are verified with an exact count.
    """

    min_sites: int = 10
    keep_first: bool = False
    max_lost_fraction: float = 0.5
    min_lost_chars: int = 500
    sketch_bits: int = 10
    standard_errors: float = 6.0

    @property
    def margin(self) -> int:
        return math.ceil(
            self.min_sites
            * self.standard_errors
            * 1.04
            / math.sqrt(2**self.sketch_bits)
        )


def remove_boilerplate(
    docs: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    site_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from each (doc_id, text, site) row.

    Return doc_id, the cleaned text, n_lines, n_removed and removed_lines (0-based line numbers).

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are always kept.
    A null text stays null and has no lines. All rows with a null site count as a single site, so
    duplicate rows never increase a line's site count. Ids may be null or duplicated.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    return _strip_boilerplate_lines(
        docs.select("doc_id", "text", site_col), config, site_col
    ).selectExpr(
        "doc_id",
        "cleaned AS text",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def clean_documents(
    docs: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    site_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines, preserving all columns, and drop documents that were mostly boilerplate."""
    removed_chars = length("row.text") - length("cleaned")
    is_mostly_boilerplate = (removed_chars >= config.min_lost_chars) & (
        removed_chars > config.max_lost_fraction * length("row.text")
    )
    has_words = col("cleaned").rlike(f"[^{WHITE_SPACE}]")
    retained_df = _strip_boilerplate_lines(docs, config, site_col).filter(
        (size("removed_lines") == 0) | (has_words & ~is_mostly_boilerplate)
    )
    return unpack_rows(retained_df, col("cleaned"))


def find_boilerplate_lines(lines_df: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Find the lines that appear on at least ``min_sites`` sites, given (line_hash, site_hash, doc_id) rows.

    Return line_hash, first_doc (the smallest doc_id), n_sites and is_exact.
    """
    approx_site_count = hll_sketch_estimate(
        hll_sketch_agg("site_hash", config.sketch_bits)
    )
    estimates_df = lines_df.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_doc"), approx_site_count.alias("n_sites")
    )
    candidates_df = materialize(
        estimates_df.filter(col("n_sites") >= config.min_sites - config.margin)
    )
    is_above_margin = col("n_sites") > config.min_sites + config.margin
    exact_counts_df = (
        skew_join(
            lines_df,
            candidates_df.filter(~is_above_margin).drop("n_sites"),
            "line_hash",
        )
        .groupBy("line_hash", "first_doc")
        .agg(count_distinct("site_hash").alias("n_sites"))
        .filter(col("n_sites") >= config.min_sites)
    )
    return (
        candidates_df.filter(is_above_margin)
        .withColumn("is_exact", lit(False))
        .union(exact_counts_df.withColumn("is_exact", lit(True)))
    )


def _strip_boilerplate_lines(
    docs: DataFrame, config: BoilerplateConfig, site_col: str
) -> DataFrame:
    """Return each ``row`` with its removed_lines, n_lines and ``cleaned`` text. Lines are shuffled only as hashes."""
    lines_df = staged(_hash_lines(docs, site_col), "lines")
    matches_df = skew_join(
        lines_df,
        find_boilerplate_lines(lines_df, config).select("line_hash", "first_doc"),
        "line_hash",
    )
    if config.keep_first:
        matches_df = matches_df.filter("NOT doc_id <=> first_doc")
    removals_df = matches_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )
    joined_df = null_safe_join(
        pack_rows(docs, "doc_id", text_hash()),
        materialize_with_size(removals_df).join_side,
        DOCUMENT_KEY,
        "left",
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), line_no -> lines[line_no])"
    return joined_df.withColumn("lines", split("row.text", "\n")).selectExpr(
        "doc_id",
        "row",
        "bigint(nvl2(lines, size(lines), 0)) AS n_lines",
        "coalesce(removed_lines, array()) AS removed_lines",
        f"nvl2(removed_lines, array_join({retained_lines_sql}, '\n'), row.text) AS cleaned",
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    keyed_df = docs.select(
        "doc_id", text_hash(), xxhash64(site_col).alias("site_hash"), "text"
    )
    lines_df = keyed_df.select(
        *DOCUMENT_KEY,
        "site_hash",
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    trimmed_df = lines_df.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        "line != ''"
    )
    return trimmed_df.withColumn("line_hash", unhex(md5("line"))).drop("line")
