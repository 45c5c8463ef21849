import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwright.llm import alignment
from reelwright.llm.alignment import (
    MAX_BROADCAST_PAIRS,
    align_tokens,
    build_link_table,
    parse_groups,
    score_links,
)
from reelwright.llm.diagonals import diagonal_run_lengths, find_group_ends
from reelwright.llm.queries import token_alignment_report
from tests.comparison import assert_same_rows, collect_dicts, source_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def reference_alignment(rows: list[dict], tokenizer_paths: list[str]) -> list[dict]:
    """Encode each full text with both tokenizers and link the tokens byte by byte."""
    tokenizer_a = Tokenizer.from_file(tokenizer_paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_paths[1])
    tokenizer_a.encode_special_tokens = True
    results = []
    for row in rows:
        text = row["text"] or ""
        a_ids, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        pieces = [
            (tokenizer_b.id_to_piece(b_id), tokenizer_b.is_byte(b_id)) for b_id in b_ids
        ]
        piece_bytes = [
            bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode()
            for p, is_byte in pieces
        ]
        if b"".join(piece_bytes) != f" {text}".encode():
            a_ids, b_ids, piece_bytes = [], [], []
        token_sizes = [len(tokenizer_a.id_to_token(a_id)) for a_id in a_ids], list(
            map(len, piece_bytes)
        )
        byte_to_token = [
            [index for index, size in enumerate(sizes) for _ in range(size)]
            for sizes in token_sizes
        ]
        a_ends, b_ends = (
            {end: count for count, end in enumerate(accumulate(sizes, initial=0))}
            for sizes in token_sizes
        )
        boundaries = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
        groups = [
            f"{a_ids[i:k]}|{b_ids[j:m]}".translate(str.maketrans("", "", "[] "))
            for (i, j), (k, m) in pairwise(boundaries)
        ]
        links = [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token, strict=True))]
        counts = {
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(links),
        }
        results.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "groups": ";".join(groups),
                "links": links,
            }
        )
    n_docs = Counter(pair for result in results for pair in set(result["links"]))
    max_n_docs = Counter()
    for (a_id, _), count in n_docs.items():
        max_n_docs[a_id] = max(max_n_docs[a_id], count)
    for result in results:
        links = result.pop("links")
        result["n_best"] = sum(n_docs[pair] == max_n_docs[pair[0]] for pair in links)
        result["count_sum"] = sum(n_docs[pair] for pair in links)
    return results


def test_corpus_alignment_matches_reference(spark, source_dir, files):
    expected = reference_alignment(source_rows(source_dir, "documents"), files)
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(collect_dicts(token_alignment_report(spark, source_dir)), expected)


@pytest.mark.parametrize("max_broadcast_pairs", [0, MAX_BROADCAST_PAIRS])
def test_edge_cases_match_reference_with_and_without_broadcast(
    spark, files, max_broadcast_pairs
):
    fragments = [
        *"    \n\tAΣé'1٣.!😀語\x85\xa0\x1c\x00　",
        "'s",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "the",
        "ing",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "ends in a space ",
        "holds ▁ the mark",
        " " * 100,
        " ".join(generate_texts(1, 30_000)),
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(600)
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows += [rows[30], rows[30], rows[31] | {"doc_id": 30}, rows[32] | {"doc_id": None}]
    scored_df = score_links(
        align_tokens(documents(spark, rows), *files), max_broadcast_pairs
    )
    assert_same_rows(collect_dicts(scored_df), reference_alignment(rows, files))


def test_word_cache_is_bounded_and_does_not_change_results(files, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_WORD_BYTES", 50_000)
    aligner = alignment._get_aligner(
        Path(files[0]).read_text("utf-8"), Path(files[1]).read_bytes()
    )
    for seed in (0, 0, 1, 2, 3, 4, 5, 0):
        words = pa.array(
            sorted(
                {
                    f" {word}"
                    for word in (*generate_texts(seed, 400, vocabulary=2000), "▁")
                }
            )
        )
        assert aligner.align(words) == alignment._align_words(words, *aligner.sides)
        assert 0 < aligner.known.nbytes <= 50_000


def test_parsed_groups_and_link_table_contain_token_ids(spark, files):
    aligned_df = align_tokens(documents(spark, ["the 12", "the", None]), *files)
    word_group = {"a": [262], "b": [272]}
    number_group = {"a": [1105], "b": [28705, 28740, 28750]}
    parsed_df = aligned_df.select("doc_id", parse_groups("groups").alias("groups"))
    assert values(parsed_df, "doc_id", "groups") == [
        (0, [word_group, number_group]),
        (1, [word_group]),
        (2, []),
    ]
    expected_links = [
        (262, 272, 2, True),
        *((1105, b_id, 1, True) for b_id in number_group["b"]),
    ]
    assert (
        sorted(
            values(build_link_table(aligned_df), "a_id", "b_id", "n_docs", "is_best")
        )
        == expected_links
    )


@pytest.mark.parametrize("texts", [[], [None], ["▁"]])
def test_corpus_without_tokens_yields_zero_counts(spark, files, texts):
    scored_df = score_links(align_tokens(documents(spark, texts), *files))
    assert values(scored_df, "n_a", "n_links", "count_sum", "groups") == [
        (0, 0, 0, "")
    ] * len(texts)


def test_diagonal_run_stops_at_mismatch_that_preserves_index_shift():
    a_ends = np.arange(3, 300, 3)
    b_ends = np.where(np.arange(99) == 40, a_ends + 1, a_ends)
    assert diagonal_run_lengths(
        a_ends, b_ends, *np.array([[0, 41], [0, 41], [99, 99]])
    ).tolist() == [40, 58]


@pytest.mark.parametrize("seed", range(10))
def test_groups_end_at_common_offsets(seed):
    rng = random.Random(seed)
    common_offsets = {*rng.sample(range(1, 3000), 800), 1000, 3000}
    a_ends, b_ends = (
        np.array(sorted(common_offsets | set(rng.sample(range(1, 3000), seed**3))))
        for _ in "ab"
    )
    segment_bounds = [
        np.searchsorted(ends, [0, 1000, 1000, 3000], "right")
        for ends in (a_ends, b_ends)
    ]
    a_group_ends, b_group_ends = find_group_ends(a_ends, b_ends, *segment_bounds)
    assert (
        a_ends[a_group_ends].tolist()
        == b_ends[b_group_ends].tolist()
        == np.intersect1d(a_ends, b_ends).tolist()
    )
