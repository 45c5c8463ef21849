import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from reelwright.llm import bpe
from reelwright.llm.queries import default_tokenizer, token_digests
from reelwright.session import create_small_df
from tests.comparison import assert_same_rows, collect_dicts, source_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def reference_encode_decode(
    tokenizer: Tokenizer, text: str | None
) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_corpus_digests_match_reference_tokenizer(spark, source_dir, tokenizer):
    expected = []
    for row in source_rows(source_dir, "documents"):
        packed_ids, decoded = reference_encode_decode(tokenizer, row["text"])
        digests = {
            "ids_sha256": hashlib.sha256(packed_ids),
            "decoded_sha256": hashlib.sha256(decoded.encode()),
        }
        hex_digests = {name: digest.hexdigest() for name, digest in digests.items()}
        expected.append(
            {"doc_id": row["doc_id"], "n_tokens": len(packed_ids) // 4} | hex_digests
        )
    assert_same_rows(collect_dicts(token_digests(spark, source_dir)), expected)


@pytest.mark.parametrize("common_word_bytes", [0, 2000, bpe.COMMON_WORD_BYTES])
def test_edge_cases_match_reference_tokenizer_for_any_broadcast_size(
    spark, tokenizer, common_word_bytes
):
    fragments = [
        *" \n\tAΣςJİé'1٣.😀語\x85\xa0\x1c",
        "\N{COMBINING CARON}",
        "'s",
        "<|endoftext|>",
        "<|",
        "the",
        "ﬁ",
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_texts(1, 90_000))]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(300)
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows += [
        rows[30],
        rows[30],
        rows[31] | {"doc_id": 30},
        rows[32] | {"doc_id": None},
        rows[33] | {"doc_id": None},
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), default_tokenizer(), common_word_bytes
    )
    round_trips = [
        (row["doc_id"], *reference_encode_decode(tokenizer, row["text"]))
        for row in rows
    ]
    expected = [
        dict(zip(["doc_id", "packed_ids", "decoded"], round_trip, strict=True))
        for round_trip in round_trips
    ]
    assert_same_rows(
        collect_dicts(bpe.decode(encoded_df, default_tokenizer())), expected
    )


def test_highly_compressible_texts_are_decompressed_with_bounded_memory():
    text = b"la " * 100_000
    common_words = pa.table(
        {"word": ["la"], "ids": pa.array([[7]], pa.list_(pa.int32()))}
    )
    row = {
        "row": 0,
        "n_bytes": len(text),
        "compressed": zstandard.compress(text),
        "rare_ids": [],
    }
    baseline_bytes = pa.total_allocated_bytes()
    n_tokens = 0
    for batch in bpe.assemble_ids(
        pa.RecordBatch.from_pylist([row] * 200), common_words
    ):
        n_tokens += len(batch["ids"].flatten())
        assert pa.total_allocated_bytes() - baseline_bytes < 4 * bpe.LOOKUP_BYTES
    assert n_tokens == 200 * 100_000


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    words_df = bpe.build_word_table(
        documents(spark, ["to be\nor", "or to be,", None]), default_tokenizer()
    )
    counts = {"be": 1, "be,": 1, "or": 2, "to": 2}
    assert values(words_df, "word", "n", "ids") == [
        (word, n, tokenizer.encode(word).ids) for word, n in counts.items()
    ]


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark, tokenizer):
    id_lists = [None, [], [99_999], [None, 320, 99_999, 49_407]]
    rows = [
        {"row": index, "piece": "extra", "ids": ids}
        for index, ids in enumerate(id_lists)
    ]
    decoded_df = bpe.decode(
        create_small_df(spark, rows, "row INT, piece STRING, ids ARRAY<INT>"),
        default_tokenizer(),
    )
    expected_texts = [
        "",
        "",
        "",
        tokenizer.decode([320, 99_999, 49_407], skip_special_tokens=False),
    ]
    assert values(decoded_df, "row", "piece", "decoded") == [
        (index, "extra", text) for index, text in enumerate(expected_texts)
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_words_yields_empty_encodings(spark, texts):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, texts), default_tokenizer()), default_tokenizer()
    )
    assert values(decoded_df, "packed_ids", "decoded") == [(b"", "")] * len(texts)


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
