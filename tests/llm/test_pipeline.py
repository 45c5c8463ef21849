from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelwright.llm.queries import default_tokenizer
from reelwright.llm.runtime import staged
from tests.comparison import collect_dicts, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        {
            "source": f"site{n % 12:02d}",
            "text": " ".join(generate_texts(n, 100)) + "\nAccept cookies",
        }
        for n in range(48)
    ]
    rows += [
        rows[1] | {"text": rows[1]["text"].replace("\n", " more\n")},
        rows[2],
        {"text": "Accept cookies"},
    ]
    rows = [row | {"doc_id": i, "lang": "en"} for i, row in enumerate(rows)]
    rows += [
        rows[3],
        {"doc_id": None, "text": "nameless"},
        {"doc_id": 99, "text": "1 2 3"},
    ]
    rows += [
        {"doc_id": 100 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df, results = documents(spark, rows), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.drop("mix_position").dtypes == input_dtypes
        docs_df = staged(stage(spark, docs_df, str(tmp_path)), name)
        results[name] = collect_dicts(docs_df)

    id_counts = [
        Counter(row["doc_id"] for row in stage_rows)
        for stage_rows in (rows, *results.values())
    ]
    assert set(id_counts[0] - id_counts[1]) == {99, 100, 101, 102, 104}
    assert set(id_counts[1] - id_counts[2]) == {50}
    assert [
        row["doc_id"] for row in results["line_dedup"] if "cookies" in row["text"]
    ] == [0]
    assert id_counts[2] - id_counts[3] == Counter([3, 48, 49])
    assert set(id_counts[4]) < set(id_counts[3]) and 1 < max(id_counts[4].values()) <= 3
    word_counts = Counter()
    for row in results["source_mix"]:
        word_counts[row["source"]] += len(row["text"].split())
    assert [word_counts["site00"] / 5, word_counts["site01"] / 2] == pytest.approx(
        [word_counts["site02"]] * 2, abs=1
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert Counter(
        (row["doc_id"], *row["ids"]) for row in results["bpe_encode"]
    ) == Counter(
        (row["doc_id"], *tokenizer.encode(row["text"]).ids)
        for row in results["source_mix"]
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("language_id", [None, 2, 3, 3]),
        ("line_dedup", [None, None, 0, 1, 2, 3, 3]),
        ("near_dedup", [None, None, 0, 1, 2, 3]),
        ("source_mix", [None, 2, 3, 3]),
        ("bpe_encode", [None, None, 0, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, staying):
    duplicate_row = {"doc_id": 3, "text": "twice over", "lang": "en"}
    rows = [
        None,
        "",
        "long " * 50_000,
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": "nameless"},
    ]
    docs_df = documents(spark, [*rows, {"doc_id": None, "n_chars": None}])
    assert (
        values(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)), "doc_id"
        )
        == staying
    )


@pytest.mark.parametrize("rows", [[], [{"text": "the only text", "lang": "en"}]])
def test_pipeline_handles_empty_and_single_document_corpora(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "mix_position", "n_tokens", "ids"]
    assert [row["n_tokens"] for row in collect_dicts(result_df)] == [3] * len(rows)


def test_mix_position_restores_source_interleaving_after_shuffle(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(
        spark,
        [
            {"source": "abc"[n % 3], "text": " ".join(generate_texts(n, 512))}
            for n in range(384)
        ],
    )
    for stage in (corpus_pipeline.mix, corpus_pipeline.tokenize):
        docs_df = staged(stage(spark, docs_df, str(tmp_path)), "stage")
    sources = [doc_id % 3 for _, doc_id in values(docs_df, "mix_position", "doc_id")]
    for start in range(len(sources) - 96):
        assert [
            sources[start : start + 96].count(n) for n in range(3)
        ] == pytest.approx([60, 24, 12], abs=8)


def test_near_duplicates_across_sources_deduplicate_to_one_document(spark, tmp_path):
    lines = [" ".join(generate_texts(seed, 30)) for seed in range(20)]
    near_duplicates = [
        "\n".join([*lines[:n], f"{lines[n]} edited", *lines[n + 1 :]])
        for n in range(15)
    ]
    docs_df = documents(
        spark,
        [
            {"source": f"site{n}", "text": text}
            for n, text in enumerate(near_duplicates)
        ],
    )
    for stage in (corpus_pipeline.remove_shared_lines, corpus_pipeline.deduplicate):
        docs_df = stage(spark, docs_df, str(tmp_path))
    assert values(docs_df, "text") == near_duplicates[:1]
