"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Alignment is needed to transfer labels, losses or logits between vocabularies. Neither tokenizer
produces a token that spans a visible character and the following space. Each task therefore splits its
texts at those boundaries, encodes the uncached words, aligns them as one concatenated sequence using
``diagonals``, and reassembles each text from its words.
"""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwright.llm.diagonals import find_group_ends, find_token_overlaps
from reelwright.llm.runtime import (
    with_memory_release,
    prepare_workers,
    staged,
    sanitize_text,
)

# One record per distinct link in a text: the packed id pair (A's id in the high 32 bits) and its occurrence count.
LINK_DTYPE = np.dtype([("pair", "<i8"), ("times", "<u4")])
ALIGNMENT_SCHEMA = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, links BINARY"
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
WORDS_PER_LANE = 32
# Size limit of each worker's cache of aligned words.
KNOWN_WORD_BYTES = 48 * 2**20
# At 17 bytes per pair, the broadcast table takes up to 34 MB per worker.
MAX_BROADCAST_PAIRS = 2_000_000
# Bytes that a byte-level vocabulary represents as themselves; the rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def align_tokens(
    docs: DataFrame, byte_bpe_file: str, piece_model_file: str
) -> DataFrame:
    """Align each (doc_id, text) row, returning doc_id, n_a, n_b, n_groups, n_links, ``groups`` and ``links``.

    Both tokenizers encode the text with a leading space and treat special tokens as plain text. Tokens are
    grouped at shared end offsets and serialized as ``a1,a2|b1;a3|b2,b3`` (see ``parse_groups``).
    A link is a pair of tokens whose byte ranges overlap; ``links`` packs them as ``LINK_DTYPE`` records.

    Texts that are null, empty or do not round-trip through both tokenizers yield zero counts and empty
    values. Rows are aligned independently, so ids may be null or duplicated. Texts are never truncated and
    need about 25 times their size in memory. Other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    model_contents = (
        Path(byte_bpe_file).read_text("utf-8"),
        Path(piece_model_file).read_bytes(),
    )
    broadcast_models = docs.sparkSession.sparkContext.broadcast(model_contents)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _get_aligner(*broadcast_models.value)
        for batch in with_memory_release(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | _align_texts(batch["spaced"], aligner)
            )

    prefixed_text = concat(
        when(col("text") != "", " ").otherwise(""), sanitize_text()
    ).alias("spaced")
    return docs.select("doc_id", prefixed_text).mapInArrow(
        align_batches, f"{docs.select('doc_id').schema.toDDL()}, {ALIGNMENT_SCHEMA}"
    )


def parse_groups(groups: Column | str) -> Column:
    """Parse serialized groups into an array of (a, b) structs, where each field is an array of token ids."""

    def parse_group(group: Column) -> Column:
        ids = [
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        ]
        return struct(ids[0].alias("a"), ids[1].alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def build_link_table(aligned_df: DataFrame) -> DataFrame:
    """Return each linked (a_id, b_id) pair with ``n_docs``, the number of rows that contain it.

    ``is_best`` flags the pair with the highest ``n_docs`` for each A id, including ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            links, _ = _unpack_links(batch["links"])
            yield pa.record_batch(
                pa.array(links["pair"].copy()).value_counts().flatten(),
                ["pair", "n_docs"],
            )

    prepare_workers(aligned_df.sparkSession)
    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_pairs, "pair BIGINT, n_docs BIGINT"
    )
    totals_df = partial_counts_df.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    pairs_df = totals_df.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", "int(pair & 4294967295) AS b_id", "n_docs"
    )
    # Each window partition is bounded: an A id has at most one row per B id.
    return pairs_df.withColumn(
        "is_best", col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's ``links`` with two corpus frequency scores, n_best and count_sum.

    n_best counts the links flagged ``is_best`` by ``build_link_table``, and count_sum sums ``n_docs`` over
    all links. The link table is broadcast if it has at most ``max_broadcast_pairs`` rows; otherwise a
    shuffle join is used. Both strategies give the same result.
    """
    passthrough_cols = aligned_df.drop("links", "n_best", "count_sum").columns
    rows_df = aligned_df.select(
        struct(*passthrough_cols).alias("row"),
        monotonically_increasing_id().alias("row_no"),
        "links",
    )
    rows_df = staged(rows_df, "aligned")
    stats_df = build_link_table(rows_df).selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id AS pair", "n_docs", "is_best"
    )
    stats_df = staged(stats_df, "links")
    if stats_df.count() <= max_broadcast_pairs:
        columns = [
            column.to_numpy() for column in stats_df.toArrow().sort_by("pair").columns
        ]
        lookup_stats = partial(
            _lookup_link_stats,
            table=rows_df.sparkSession.sparkContext.broadcast(columns),
        )
        output_schema = (
            f"{rows_df.select('row').schema.toDDL()}, n_best BIGINT, count_sum BIGINT"
        )
        scored_df = rows_df.select("row", "links").mapInArrow(
            lookup_stats, output_schema
        )
    else:
        links_df = rows_df.select("row_no", "links").mapInArrow(
            _explode_links, "row_no BIGINT, pair BIGINT, times BIGINT"
        )
        agg_exprs = expr("sum(if(is_best, times, 0)) AS n_best"), expr(
            "sum(times * n_docs) AS count_sum"
        )
        scored_df = rows_df.join(
            links_df.join(stats_df, "pair").groupBy("row_no").agg(*agg_exprs),
            "row_no",
            "left",
        ).fillna(0)
    return scored_df.select("row.*", "n_best", "count_sum")


class _ByteBpeEncoder:
    def __init__(self, definition: str):
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        non_printable_bytes = [
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        ]
        code_point_to_byte = dict(enumerate(non_printable_bytes, 256))
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spellings = pa.array(
            [
                token.translate(code_point_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, words: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        )


class _SentencePieceEncoder:
    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.spellings = pa.array(
            map(self._spelling, range(self.model.get_piece_size())), pa.binary()
        )

    def encode(self, words: list[str]) -> Iterable[list[int]]:
        # Strip the leading space because SentencePiece adds it back as a dummy prefix.
        return self.model.encode([word[1:] for word in words], num_threads=1)

    def _spelling(self, token_id: int) -> bytes:
        piece = self.model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.model.is_byte(token_id)
            else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
        )


class _WordAligner:
    """Word aligner with a size-limited cache. On overflow, only the current batch's cache hits are retained."""

    def __init__(self, *encoders: _ByteBpeEncoder | _SentencePieceEncoder):
        self.sides = encoders
        self.known = _align_words(pa.array([], pa.string()), *encoders)

    def align(self, words: pa.Array) -> pa.RecordBatch:
        cache_indices = pc.index_in(words, self.known["word"]).fill_null(-1).to_numpy()
        is_new = cache_indices < 0
        combined = pa.concat_batches(
            [self.known, _align_words(words.filter(is_new), *self.sides)]
        )
        aligned = combined.take(
            np.where(is_new, len(self.known) + np.cumsum(is_new) - 1, cache_indices)
        )
        self.known = (
            combined if combined.nbytes <= KNOWN_WORD_BYTES else aligned.filter(~is_new)
        )
        return aligned


@lru_cache(maxsize=1)
def _get_aligner(definition: str, model: bytes) -> _WordAligner:
    """Return the aligner shared by all of a worker's tasks, since a discarded tokenizer leaks its word cache."""
    return _WordAligner(_ByteBpeEncoder(definition), _SentencePieceEncoder(model))


def _align_texts(texts: pa.Array, aligner: _WordAligner) -> dict[str, pa.Array]:
    words, offsets = _split_on_spaces(texts)
    aligned, word_indices = aligner.align(words.dictionary), words.indices.to_numpy()
    is_lossless = (
        np.diff(_offsets(aligned["n_groups"].to_numpy()[word_indices] == 0)[offsets])
        == 0
    )
    word_indices, offsets = word_indices[
        np.repeat(is_lossless, np.diff(offsets))
    ], _offsets(np.diff(offsets) * is_lossless)
    counts = {
        name: np.diff(_offsets(aligned[name].to_numpy()[word_indices])[offsets])
        for name in COUNT_COLUMNS
    }
    return counts | {
        "groups": pc.binary_join(
            pa.ListArray.from_arrays(offsets, aligned["groups"].take(word_indices)), ";"
        ),
        "links": _pack_links(aligned["links"], word_indices, counts["n_links"]),
    }


def _split_on_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character.

    Return the dictionary-encoded words and each text's offsets into them.
    """
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    byte_values = np.frombuffer(data, np.uint8)
    text_offsets = _offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = (
        (byte_values[1:] == ord(" "))
        & (byte_values[:-1] >= ord("!"))
        & (byte_values[:-1] <= ord("~"))
    )
    # Keep a trailing space attached to the last word, since tokenizer B would see a lone space as empty input.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _array_from_offsets(
        data, word_offsets, pa.string()
    ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _align_words(
    words: pa.Array, *encoders: _ByteBpeEncoder | _SentencePieceEncoder
) -> pa.RecordBatch:
    """Return the four counts, serialized groups and linked id pairs for each word.

    Words that do not round-trip through both tokenizers get zero counts and no groups or links.
    """
    encoded, is_lossless = [], np.ones(len(words), bool)
    for encoder in encoders:
        chunks = (
            words[start : start + 4096].to_pylist()
            for start in range(0, len(words), 4096)
        )
        ids = pa.array(
            (ids for chunk in chunks for ids in encoder.encode(chunk)),
            pa.list_(pa.int32()),
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, encoder.spellings.take(ids.values)),
            b"",
        )
        is_lossless &= pc.equal(decoded, words.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        encoded.append(ids)
    a_ids, b_ids = (ids.filter(is_lossless).flatten().to_numpy() for ids in encoded)
    a_offsets, b_offsets = (
        _offsets(ids.value_lengths().to_numpy() * is_lossless) for ids in encoded
    )
    a_ends, b_ends = (
        np.cumsum(pc.binary_length(encoder.spellings).to_numpy()[ids])
        for encoder, ids in zip(encoders, (a_ids, b_ids), strict=True)
    )

    lane_offsets = np.append(np.arange(0, len(words), WORDS_PER_LANE), len(words))
    a_is_group_end, b_is_group_end = find_group_ends(
        a_ends, b_ends, a_offsets[lane_offsets], b_offsets[lane_offsets]
    )
    a_indices, b_indices = find_token_overlaps(a_ends, b_ends, a_is_group_end)

    group_offsets = _offsets(a_is_group_end)[a_offsets]
    link_offsets = np.searchsorted(a_indices, a_offsets)
    groups = pc.binary_join_element_wise(
        _serialize_groups(a_ids, a_is_group_end),
        _serialize_groups(b_ids, b_is_group_end),
        "|",
    )
    all_offsets = a_offsets, b_offsets, group_offsets, link_offsets
    return pa.record_batch(
        {
            "word": words,
            **{
                name: np.diff(offsets).astype(np.int32)
                for name, offsets in zip(COUNT_COLUMNS, all_offsets, strict=True)
            },
            "groups": pc.binary_join(
                pa.ListArray.from_arrays(group_offsets, groups), ";"
            ),
            "links": pa.ListArray.from_arrays(
                link_offsets, a_ids[a_indices].astype(np.int64) << 32 | b_ids[b_indices]
            ),
        }
    )


def _serialize_groups(ids: np.ndarray, is_group_end: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.flatnonzero(is_group_end) + 1)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.array(ids).cast(pa.string())), ","
    )


def _pack_links(
    word_links: pa.ListArray, word_indices: np.ndarray, n_links: np.ndarray
) -> pa.Array:
    """Pack each text's distinct links as binary, given the word indices of all texts and the link count per text."""
    pairs = word_links.values.dictionary_encode()
    text_pair_keys = np.repeat(np.arange(len(n_links)) << 32, n_links)
    text_pair_keys |= (
        pa.ListArray.from_arrays(word_links.offsets, pairs.indices)
        .take(word_indices)
        .values.to_numpy()
    )
    text_pair_keys, counts = np.unique(text_pair_keys, return_counts=True)
    links = np.empty(len(text_pair_keys), LINK_DTYPE)
    links["pair"], links["times"] = (
        pairs.dictionary.to_numpy()[text_pair_keys & (2**32 - 1)],
        counts,
    )
    offsets = np.searchsorted(text_pair_keys, np.arange(len(n_links) + 1) << 32)
    return _array_from_offsets(
        links.tobytes(), offsets * LINK_DTYPE.itemsize, pa.binary()
    )


def _unpack_links(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the links of all rows as a flat array, along with each row's offsets into it."""
    sizes = pc.binary_length(links).to_numpy() // LINK_DTYPE.itemsize
    return np.frombuffer(b"".join(links.to_pylist()), LINK_DTYPE), _offsets(sizes)


def _lookup_link_stats(
    batches: Iterator[pa.RecordBatch], table: Broadcast
) -> Iterator[pa.RecordBatch]:
    pairs, n_docs, is_best = table.value
    for batch in with_memory_release(batches):
        links, offsets = _unpack_links(batch["links"])
        pair_indices = np.searchsorted(pairs, links["pair"])
        sums = [
            np.diff(_offsets(values[pair_indices] * links["times"])[offsets])
            for values in (is_best, n_docs)
        ]
        yield pa.record_batch([batch["row"], *sums], ["row", "n_best", "count_sum"])


def _explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in with_memory_release(batches):
        links, offsets = _unpack_links(batch["links"])
        row_ids = np.repeat(batch["row_no"].to_numpy(), np.diff(offsets))
        yield pa.record_batch(
            {"row_no": row_ids}
            | {name: links[name].astype(np.int64) for name in LINK_DTYPE.names}
        )


def _array_from_offsets(
    data: bytes, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))
