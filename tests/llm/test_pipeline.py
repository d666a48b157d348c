"""Test that each pipeline stage removes exactly the test data it targets."""

import random
from collections import Counter

import corpus_pipeline
from lakeferry.functions.frames import create_report_df
from lakeferry.llm.steps import stored
from lakeferry.storage import shared
from tests.llm.corpora import SYLLABLES, collect_by_id, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_filters_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(12)
    languages = sorted(SYLLABLES)
    passage = generate_text(rng, 55)
    benchmark_text = generate_text(rng, 25)
    texts = {n: generate_text(rng, 120, languages[n % 3]) for n in range(30)}
    clean_ids = set(texts)
    texts |= {
        30: None,
        31: "123 456",
        33: texts[0],
        36: texts[3] + " kalo",
        39: f"{generate_text(rng, 90)} {passage}",
        42: f"{passage}\n{generate_text(rng, 70)}",
        45: passage,
        48: f"{generate_text(rng, 20_000)} {benchmark_text}",
    }
    rows = [
        (n, text, languages[n % 3] if n != 5 else None, f"s{n % 4}" if n else None, 0)
        for n, text in texts.items()
    ]
    rows += [rows[7], (None, generate_text(rng, 30), "aa", "s1", None)]
    create_report_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = table(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, stage_outputs[name] = result, collect_by_id(result)
    assert {
        name: set(output) - clean_ids - {None} for name, output in stage_outputs.items()
    } == {
        "language_id": {33, 36, 39, 42, 45, 48},
        "near_dedup": {39, 42, 45, 48},
        "substring_dedup": {39, 42, 48},
        "decontamination": {39, 42},
    }
    final_docs = stage_outputs["decontamination"]
    assert all(final_docs[n].text == texts[n] for n in clean_ids | {39})
    assert final_docs[42].text == texts[42].split("\n")[1] and final_docs[
        42
    ].n_chars == len(final_docs[42].text)

    blocks = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= clean_ids | {
        39,
        42,
    }
    assert abs(word_counts.total() - (30 * 120 + 145 + 70)) <= 2

    monkeypatch.setattr(shared, "shared_folder", lambda _: str(tmp_path / "shared"))
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(blocks)
    assert len(list((tmp_path / "shared").iterdir())) == 1


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    create_report_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_report_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mixed_df.columns == ["shard", "slot", "source", "n_words", "text", "doc_ids"]
        and mixed_df.isEmpty()
    )
