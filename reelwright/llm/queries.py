"""Queries that run each corpus operator with production settings over a full table in a source directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from reelwright.llm import bpe
from reelwright.llm.alignment import align_tokens, score_links
from reelwright.llm.boilerplate import remove_boilerplate
from reelwright.llm.divergence import audit_sources
from reelwright.llm.languages import identify_languages, train_language_model
from reelwright.llm.licenses import scan_licenses
from reelwright.llm.mixing import mix_sources
from reelwright.llm.near_duplicates import find_near_duplicates
from reelwright.llm.personal_data import PII_KINDS, find_personal_data
from reelwright.llm.repetition import evaluate_repetition
from reelwright.llm.substrings import remove_repeated_substrings
from reelwright.llm.urls import UrlRule, classify_urls, label_pages
from reelwright.llm.vector_duplicates import find_vector_duplicates
from reelwright.session import configure
from reelwright.sources.files import Folder

# Cycled over the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet``. A single file is repartitioned, since it may hold one row group and run as one task."""
    folder = Folder(configure(spark), source_dir)
    df = spark.read.parquet(folder.path(f"{name}.parquet"))
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if folder.is_file(f"{name}.parquet")
        else df
    )


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, for a mix the size of the corpus."""
    return mix_sources(read_corpus(spark, source_dir), SOURCE_WEIGHTS).documents


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (75% Jaccard on five-word shingles) and whether it is kept."""
    return find_near_duplicates(read_corpus(spark, source_dir))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity of at least 0.9), its group, and whether it is kept."""
    return find_vector_duplicates(read_corpus(spark, source_dir, "embeddings"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules or host-level signals from the crawl."""
    pages = read_corpus(spark, source_dir, "pages")
    return classify_urls(pages, label_pages(pages), URL_RULES)


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plain PII spans, plus all spans, including obfuscated ones."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.is_disguised)
    return find_personal_data(read_corpus(spark, source_dir)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics and whether it passes the quality thresholds."""
    return evaluate_repetition(read_corpus(spark, source_dir)).drop(
        "covered_chars", "repeats"
    )


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's exact license name positions, all detected licenses, and the best similarity score."""

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices.label)), ",")

    name_matches = F.filter("notices", lambda notice: notice.is_name)
    return scan_licenses(read_corpus(spark, source_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.first_word).alias("first_word"),
        array_max(name_matches.first_word).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus(spark, source_dir),
        tokenizer_file or default_tokenizer(),
        and_decode=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus(spark, source_dir)
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def cleaned_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources, and report which lines each document lost."""
    return remove_boilerplate(read_corpus(spark, source_dir))


def repeated_substring_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's bytes covered by 400-byte substrings repeated in the corpus, and a digest of the rest."""
    return remove_repeated_substrings(read_corpus(spark, source_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_alignment_report(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how each document's tokens align across two vocabularies, and the corpus frequency of those links."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocab_paths = [
        os.path.join(vocab_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]
    digest = expr("if(n_groups = 0, '', sha2(groups, 256))")
    aligned = align_tokens(read_corpus(spark, source_dir), *vocab_paths).withColumn(
        "groups_sha256", digest
    )
    return score_links(aligned.drop("groups")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per language and source, the divergence from each other source and the ten most overrepresented terms."""
    return audit_sources(read_corpus(spark, source_dir))
