"""Pipeline from raw documents to training token ids: filter, clean, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including any extra ones, and the mix stage adds each row's position in the training order.
No stage truncates long texts on read, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwright.llm import bpe
from reelwright.llm.boilerplate import BoilerplateConfig, clean_documents
from reelwright.llm.languages import filter_by_language, train_language_model
from reelwright.llm.mixing import mix_sources, apply_mix
from reelwright.llm.near_duplicates import drop_near_duplicates
from reelwright.llm.queries import SOURCE_WEIGHTS, default_tokenizer, read_corpus
from reelwright.llm.runtime import staged


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages learned from the labelled documents.

    Mixed-language, null and letter-free texts are dropped. A document does not need a label or id to be kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents that were mostly boilerplate.

    The document with the smallest id keeps each shared line, so a widely copied text is retained once
    and its near duplicates leave no fragments. Null and blank texts pass through unchanged.
    """
    return clean_documents(docs, BoilerplateConfig(keep_first=True))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Rows with no words or no id are not clustered."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times, with its original id.

    The last document sampled from a source may be truncated. Null counts as a source; texts without words
    are never sampled. When ordered by ``mix_position``, any contiguous range approximates the weights.
    """
    return apply_mix(docs, mix_sources(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as doc_id, mix_position (if present), n_tokens and ids.

    A null text has no tokens.
    """
    passthrough_cols = [
        name for name in ("doc_id", "mix_position") if name in docs.columns
    ]
    return bpe.encode(docs, default_tokenizer(), keep=passthrough_cols).selectExpr(
        *passthrough_cols, "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", deduplicate),
    ("source_mix", mix),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in a folder. Each is written as Parquet and read by the next."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
