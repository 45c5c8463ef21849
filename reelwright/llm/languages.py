"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text on the executors and aggregates them in Spark. The
model is a matrix of log-probabilities whose size depends on the number of languages and hash buckets,
not on the corpus. It is broadcast, and each batch of texts is scored against it as a sparse matrix.
"""

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelwright.llm.runtime import (
    map_text_batches,
    prepare_workers,
    slice_texts,
    sanitize_text,
)
from reelwright.session import collect_small

UNDETERMINED = "und"
# With the default buckets, the model takes 256 kB per language. Exceeding this limit raises rather than truncates.
MAX_LANGUAGES = 256
# Scores are scaled to the evidence in this many average characters of the text, so mixed-language text scores low.
EVIDENCE_CHARS = 10
# Knuth's multiplier for hashing 32-bit keys.
HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class NgramConfig:
    """Feature settings: character n-grams of length 1 to ``max_order``, hashed to ``hash_bits`` bits."""

    max_order: int = 3
    hash_bits: int = 16

    def buckets(self, text: str) -> np.ndarray:
        """Return each n-gram's hash bucket, after lowercasing and collapsing runs of non-letters to one boundary."""
        letters = _lowercase_letter_table()[
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        ]
        letters = letters[np.concatenate([[True], (letters[1:] | letters[:-1]) != 0])]
        if len(letters) == 1:
            return letters[:0]
        hashes = [(letters + 1) * HASH_MULTIPLIER]
        for shift in range(1, self.max_order):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + letters[shift:])
                * HASH_MULTIPLIER
            )
        return np.concatenate(hashes) >> (32 - self.hash_bits)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` has a row per language, in code point order, and a column per bucket."""

    features: NgramConfig
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        rows = [self.features.buckets(text) for text in texts]
        sizes = np.array([len(row) for row in rows])
        nonempty = np.flatnonzero(sizes)
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.languages or not len(nonempty):
            return predictions
        # Represent the texts as a compressed sparse row (CSR) matrix whose entries are all 1.
        columns = np.concatenate(rows, dtype=np.intp)
        row_starts = (np.cumsum(sizes) - sizes)[nonempty]
        log_likelihoods = [
            np.add.reduceat(weights.take(columns), row_starts, dtype=float)
            for weights in self.log_probabilities
        ]
        # Temperature scaling corrects overconfidence from long texts and from counting each character once per order.
        temperatures = np.maximum(
            self.features.max_order, sizes[nonempty] / EVIDENCE_CHARS
        )
        logits = (np.column_stack(log_likelihoods) + self.log_priors) / temperatures[
            :, None
        ]
        posteriors = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        for text_index, lang_index, posterior in zip(
            nonempty, logits.argmax(axis=1), posteriors, strict=True
        ):
            predictions[text_index] = self.languages[lang_index], posterior
        return predictions


def train_language_model(
    docs: DataFrame, features: NgramConfig = NgramConfig(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on all (text, lang) rows with a label and at least one letter. Duplicate rows are counted separately."""
    prepare_workers(docs.sparkSession)
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    labels = sorted(
        row.lang
        for row in collect_small(
            labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, labels, features),
        "cell BIGINT, n BIGINT",
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((len(labels), 2**features.hash_bits + 1))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    nonempty = np.flatnonzero(counts[:, -1])
    ngram_counts = counts[nonempty, :-1]
    doc_counts = counts[nonempty, -1]
    is_seen = ngram_counts.any(axis=0)
    probabilities = (ngram_counts + smoothing) / (
        ngram_counts.sum(axis=1, keepdims=True) + smoothing * is_seen.sum()
    )
    # Give zero weight to n-grams unseen in training, which would otherwise favour the language with the least text.
    log_probabilities = (np.log(probabilities) * is_seen).astype(np.float32)
    return LanguageModel(
        features,
        [labels[index] for index in nonempty],
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each (doc_id, text) row from its text alone, returning doc_id, lang_pred and a ``score`` from 0 to 1.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model
    is empty. Ties go to the first language in code point order. Ids may be null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with at least ``min_score``, preserving all columns.

    By default, all of the model's languages are allowed. Texts with no letters are dropped. An empty
    model cannot classify the remaining texts, so they are all kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast = spark.sparkContext.broadcast(model)
    return map_text_batches(
        spark,
        lambda texts: broadcast.value.predict(texts.to_pylist()),
        "lang_pred STRING, score DOUBLE",
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], labels: list[str], features: NgramConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts as cells of a label-by-bucket matrix, whose extra last column counts documents."""
    n_columns = 2**features.hash_bits + 1
    counts = defaultdict(lambda: np.zeros(n_columns, np.int64))
    for batch in batches:
        for label in batch["lang"].unique():
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["lang"], label))
            ):
                rows = [features.buckets(text) for text in texts.to_pylist()]
                counts[label.as_py()] += np.bincount(
                    np.concatenate(rows), minlength=n_columns
                )
                counts[label.as_py()][-1] += sum(len(row) > 0 for row in rows)
    for label, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {"cell": labels.index(label) * n_columns + nonzero, "n": row[nonzero]}
        )


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Return a lookup table mapping each letter's code point to its lowercase code point, and non-letters to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ),
        np.uint32,
    )
