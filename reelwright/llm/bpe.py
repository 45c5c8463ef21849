"""Byte-pair encoding via a table of distinct words, and decoding via a vocabulary lookup.

A tokenizer that discards whitespace encodes text word by word, so each distinct word in the corpus
is encoded only once. Word frequencies are heavily skewed, so the token ids are joined back in two
ways. The most common words, up to a size limit, are broadcast and joined map-side. Only occurrences
of the remaining words go through a shuffle join, and are then regrouped by document and position.
Decoding joins the ids with the vocabulary, which is always small enough to broadcast.
"""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from reelwright.llm.documents import text_key
from reelwright.llm.runtime import (
    slice_by_size,
    with_memory_release,
    map_text_batches,
    prepare_workers,
    staged,
    sanitize_text,
)
from reelwright.llm.words import split_words

COMMON_WORD_BYTES = 32 * 2**20
# Bucket word counts on a log scale, with 8 levels per doubling, so there are at most 512 levels.
FREQUENCY_LEVEL_EXPR = "int(8 * log2(n))"
# Batch size limits: bytes of text per common-word lookup, and tokens per output batch.
LOOKUP_BYTES = 2**21
BATCH_TOKENS = 2**17


def build_word_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its count ``n`` and its token ``ids``."""
    prepare_workers(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer_definition(tokenizer_file)
    )

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _get_tokenizer(definition.value)
        for words in with_memory_release(batches):
            encodings = tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

    counts = docs.select(sanitize_text()).mapInArrow(
        _count_words, "word STRING, n BIGINT"
    )
    return staged(
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .withColumn("ids", encode_words("word")),
        "words",
    )


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    common_word_bytes: int = COMMON_WORD_BYTES,
    and_decode: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each (doc_id, text) row, returning the ``keep`` columns, ``ids`` and ``packed_ids``.

    ``ids`` matches the ``tokenizers`` output for the whole text, without added special tokens,
    truncation or padding. ``packed_ids`` holds the same ids as little-endian 32-bit integers.
    Null or blank text produces no tokens. Document ids may be null or duplicated.
    ``common_word_bytes`` limits the broadcast size and does not affect the result.
    Texts are never truncated. Regardless of compression ratio, a worker decompresses at most ``LOOKUP_BYTES``
    plus one text at a time. Other columns are ignored, and empty input produces empty output.

    With ``and_decode``, return the result of ``decode`` instead, avoiding a second Python worker per task.
    """
    vocabulary = (
        _broadcast_vocabulary(docs.sparkSession, tokenizer_file) if and_decode else None
    )
    word_table = build_word_table(docs, tokenizer_file)
    # A word that occurs once is needed by only one task, so it is never broadcast.
    is_common = (col("n") > 1) & (
        expr(FREQUENCY_LEVEL_EXPR)
        >= _lowest_common_level(word_table, common_word_bytes)
    )
    common_broadcast = _broadcast_table(
        docs.sparkSession, word_table.filter(is_common).select("word", "ids").toArrow()
    )
    rare_ids = _collect_rare_word_ids(
        docs, word_table.filter(~is_common).select("word", "ids"), common_broadcast
    )

    # The texts are shuffled once, for the join with their rare-word ids, so compress them first.
    texts = docs.select(
        struct(*keep).alias("row"),
        text_key(),
        expr("coalesce(octet_length(text), 0) AS n_bytes"),
        map_text_batches(docs.sparkSession, _compress, "BINARY").alias("compressed"),
    )

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words = _read_broadcast_table(common_broadcast)
        for batch in with_memory_release(batches):
            yield from assemble_ids(batch, common_words)

    # Force a sort-merge join: a broadcast join would run both Python steps in one task, permanently doubling the workers.
    joined = texts.join(rare_ids.hint("merge"), "text_key", "left").drop("text_key")
    row_ddl = texts.select("row").schema.toDDL()
    if and_decode:
        output_schema = f"{row_ddl}, packed_ids BINARY, decoded STRING"
        result = joined.mapInArrow(
            lambda batches: _join_pieces(assemble_batches(batches), vocabulary),
            output_schema,
        )
    else:
        result = joined.mapInArrow(
            assemble_batches, f"{row_ddl}, ids ARRAY<INT>, packed_ids BINARY"
        )
    return result.select("row.*", *result.columns[1:])


def assemble_ids(
    batch: pa.RecordBatch, common_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Convert (row, n_bytes, compressed, rare_ids) into size-limited batches of (row, ids, packed_ids)."""
    for texts in (
        batch[rows] for rows in slice_by_size(batch["n_bytes"], LOOKUP_BYTES)
    ):
        id_lists, indices, bounds = _lookup_word_ids(texts, common_words)
        token_offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().to_numpy()[indices])
        )[bounds]
        for rows in slice_by_size(pa.array(np.diff(token_offsets)), BATCH_TOKENS):
            ids = (
                id_lists.take(indices[bounds[rows.start] : bounds[rows.stop]])
                .values.to_numpy()
                .astype("<i4", copy=False)
            )
            offsets = (
                token_offsets[rows.start : rows.stop + 1] - token_offsets[rows.start]
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            doc_token_ids = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch(
                {
                    "row": texts["row"][rows],
                    "ids": doc_token_ids,
                    "packed_ids": packed_ids,
                }
            )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with ``decoded``: the token strings, including special tokens, joined by spaces.

    This matches the ``tokenizers`` library when the tokenizer file defines no decoder. Null or
    unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    prepare_workers(encoded.sparkSession)
    vocabulary = _broadcast_vocabulary(encoded.sparkSession, tokenizer_file)
    input_df = encoded.drop("decoded")
    output_schema = (
        input_df.drop("ids").withColumn("decoded", lit(None).cast("string")).schema
    )
    return input_df.mapInArrow(
        lambda batches: _join_pieces(batches, vocabulary), output_schema
    )


def _broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the vocabulary as an (id, piece) table."""
    tokenizer = _get_tokenizer(_read_tokenizer_definition(tokenizer_file))
    if tokenizer.decoder is not None:
        raise ValueError(
            f"{tokenizer_file} has a decoder of its own, which joining pieces would not reproduce."
        )
    piece_to_id = tokenizer.get_vocab()
    return _broadcast_table(
        spark,
        pa.table(
            {
                "id": pa.array(piece_to_id.values(), pa.int32()),
                "piece": list(piece_to_id),
            }
        ),
    )


def _join_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Decode ids with a broadcast hash join against the vocabulary. Tokens stay in their row, so there is no shuffle."""
    table = _read_broadcast_table(vocabulary)
    for batch in batches:
        matches = pc.index_in(batch["ids"].flatten(), table["id"])
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(batch["ids"]).fill_null(0))]
        )
        matched_offsets = offsets - np.searchsorted(
            np.flatnonzero(matches.is_null()), offsets
        )
        pieces = pa.ListArray.from_arrays(
            matched_offsets, table["piece"].chunk(0).take(matches.drop_null())
        )
        yield batch.append_column("decoded", pc.binary_join(pieces, " ")).drop_columns(
            "ids"
        )


def _read_tokenizer_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer = _get_tokenizer(definition)
    sample = " One  word,\nthen\tanother "
    text_encoding, *word_encodings = tokenizer.encode_batch_fast(
        [sample, *sample.split()], add_special_tokens=False
    )
    if text_encoding.ids != [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            f"{tokenizer_file} encodes white space, so its words cannot be encoded one by one."
        )
    return definition


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> Tokenizer:
    """Return a tokenizer cached per worker, because the library leaks the word cache of discarded tokenizers."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in with_memory_release(batches):
        words, _ = split_words(batch.column(0))
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _lowest_common_level(table: DataFrame, max_bytes: int) -> int:
    """Return the lowest frequency level such that all words at or above it, with their ids, fit in ``max_bytes``."""
    sizes = table.groupBy(expr(FREQUENCY_LEVEL_EXPR)).agg(
        F.sum(expr("octet_length(word) + 4L * size(ids) + 8"))
    )
    for level, size in sorted(sizes.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return level + 1
    return 0


def _broadcast_table(spark: SparkSession, table: pa.Table) -> Broadcast:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        stream, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return spark.sparkContext.broadcast(stream.getvalue().to_pybytes())


def _read_broadcast_table(broadcast: Broadcast) -> pa.Table:
    return pa.ipc.open_stream(broadcast.value).read_all()


def _lookup_row_indices(table: pa.Table, words: pa.Array) -> np.ndarray:
    """Return each distinct word's row index in the table, or -1. The batch is smaller, so it is the join's build side."""
    matches = pc.index_in(table["word"], words).combine_chunks()
    row_indices = np.full(len(words), -1, np.int32)
    row_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return row_indices


def _collect_rare_word_ids(
    docs: DataFrame, rare_words: DataFrame, common_broadcast: Broadcast
) -> DataFrame:
    """For each document containing rare words, collect their token ids in order of position."""

    @arrow_udf("array<string>")
    def extract_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _read_broadcast_table(common_broadcast)
        for texts in with_memory_release(batches):
            words, bounds = split_words(texts)
            encoded = words.dictionary_encode()
            rare_indices = np.flatnonzero(
                (_lookup_row_indices(table, encoded.dictionary) < 0)[
                    encoded.indices.to_numpy()
                ]
            )
            yield pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, bounds), words.take(rare_indices)
            )

    words_per_doc = docs.select(
        text_key(), extract_rare_words(sanitize_text()).alias("words")
    )
    occurrences = words_per_doc.select(
        "text_key", posexplode_outer("words").alias("position", "word")
    )
    # Use collect_set to deduplicate positions that come from duplicate rows.
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    matched = occurrences.join(rare_words, "word").drop("word").repartition("text_key")
    return staged(
        matched.groupBy("text_key").agg(ordered_ids.alias("rare_ids")), "rare-ids"
    )


def _compress(texts: pa.Array) -> Iterator[bytes]:
    return map(zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist())


def _lookup_word_ids(
    batch: pa.RecordBatch, common_words: pa.Table
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return the token id lists (common words, then rare), each word's index into them, and each text's word offsets."""
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, batch["compressed"].to_pylist()),
        pa.string(),
    )
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    rare_ids = batch["rare_ids"].flatten().cast(common_words["ids"].type)
    row_indices = _lookup_row_indices(common_words, encoded.dictionary)
    common_ids = common_words["ids"].take(row_indices[row_indices >= 0])
    indices = np.where(
        row_indices >= 0, np.cumsum(row_indices >= 0, dtype=np.int32) - 1, -1
    )[encoded.indices.to_numpy()]
    if np.count_nonzero(indices < 0) != len(rare_ids):
        raise RuntimeError("The documents changed while they were being encoded.")
    indices[indices < 0] = len(common_ids) + np.arange(len(rare_ids))
    return pa.concat_arrays([*common_ids.chunks, rare_ids]), indices, bounds
