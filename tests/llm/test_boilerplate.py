import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from reelwright.llm.boilerplate import (
    BoilerplateConfig,
    remove_boilerplate,
    find_boilerplate_lines,
    clean_documents,
)
from reelwright.llm.queries import cleaned_texts
from tests.comparison import assert_same_rows, collect_dicts, source_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def reference_remove_boilerplate(rows: list[dict], min_sites: int) -> list[dict]:
    sites_by_line, cleaned_rows = defaultdict(set), []
    for row in rows:
        for line in (row["text"] or "").encode().split(b"\n"):
            sites_by_line[line.strip()].add(row["source"])
    sites_by_line[b""] = set()
    for row in rows:
        lines = [] if row["text"] is None else row["text"].split("\n")
        removed_lines = {
            line_no
            for line_no, line in enumerate(lines)
            if len(sites_by_line[line.encode().strip()]) >= min_sites
        }
        text = (
            "\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_lines
            )
            if lines
            else None
        )
        stats = {
            "n_lines": len(lines),
            "n_removed": len(removed_lines),
            "removed_lines": sorted(removed_lines),
        }
        cleaned_rows.append({"doc_id": row["doc_id"], "text": text} | stats)
    return cleaned_rows


def test_cleaned_corpus_matches_exact_count_reference(spark, source_dir):
    expected = reference_remove_boilerplate(source_rows(source_dir, "documents"), 10)
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(collect_dicts(cleaned_texts(spark, source_dir)), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_cases_match_exact_count_reference(spark, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(0)
    lines = ["", " ", "Menu", " Menu\r", "menu", *(f"line {n}" for n in range(150))]
    texts = (
        ["\n".join(rng.choices(lines, k=n % 9)) for n in range(150)]
        + EDGE_CASE_TEXTS * 4
        + ["Menu\nown\n" * 20_000]
    )
    rows = [
        {"doc_id": n, "text": text, "source": rng.choice([*"abcd", "", None])}
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[8],
        rows[8],
        rows[7] | {"doc_id": 8},
        rows[6] | {"doc_id": None},
        rows[5] | {"doc_id": None},
    ]
    assert_same_rows(
        collect_dicts(
            remove_boilerplate(documents(spark, rows), BoilerplateConfig(min_sites=3))
        ),
        reference_remove_boilerplate(rows, 3),
    )
    assert remove_boilerplate(documents(spark, [])).isEmpty()


def test_lines_near_threshold_are_counted_exactly(spark):
    site_counts = [3, 500, *range(990, 1011), 5000]
    lines_df = spark.range(1).select(
        explode(lit(site_counts)).alias("line_hash"), lit(1).alias("doc_id")
    )
    lines_df = lines_df.withColumn("site", explode(sequence(lit(1), "line_hash")))
    boilerplate_df = find_boilerplate_lines(
        lines_df.withColumn("site_hash", xxhash64("site", "line_hash")),
        BoilerplateConfig(min_sites=1000),
    )
    assert values(boilerplate_df.filter("is_exact"), "line_hash", "n_sites") == [
        (n, n) for n in range(1000, 1011)
    ]
    assert values(boilerplate_df.filter("NOT is_exact"), "line_hash") == [5000]


def test_clean_documents_preserves_schema_and_can_keep_first_occurrence(spark):
    texts = ["own\nshared", "shared\n", "shared\nmore", "", None]
    docs_df = documents(
        spark, [{"source": f"site{n}", "text": text} for n, text in enumerate(texts)]
    )
    cleaned_df = clean_documents(
        docs_df, BoilerplateConfig(min_sites=3, keep_first=True)
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    assert values(cleaned_df, "doc_id", "text", "n_chars") == [
        (0, texts[0], 10),
        (2, "more", 4),
        (3, "", 0),
        (4, None, 0),
    ]
