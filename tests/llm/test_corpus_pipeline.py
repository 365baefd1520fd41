from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    records,
)
from tests.support import table, tuples


def run(spark, folder, rows, benchmark_text):
    input_df = documents(spark, rows, "lang STRING, n_chars BIGINT")
    input_df.write.parquet(f"{folder}/documents.parquet")
    benchmark = table(spark, [(0, benchmark_text)], "item_id BIGINT, text STRING")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return input_df, corpus_pipeline.run(spark, str(folder), f"{folder}/out")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [random_text(seed, 200) for seed in range(12)]
    passage = " ".join(clean_texts[0].split()[40:100])
    benchmark_text = random_text("item", 15)
    # The low-quality text, duplicates and benchmark contamination are synthetic test data.
    texts = {
        **dict(enumerate(clean_texts)),
        20: random_text(20, 200).upper().replace(" ", "!! "),
        21: replace_random_words(clean_texts[1], 0, 1),
        22: f"{random_text(22, 70)} here {passage} there {random_text(-22, 70)}",
        23: f"{random_text(23, 70)} here {benchmark_text}",
    }
    rows = [(doc_id, text, "aa", len(text)) for doc_id, text in texts.items()]
    input_df, segments = run(
        spark,
        tmp_path,
        rows + [(*row, None, None) for row in make_edge_case_rows()],
        benchmark_text,
    )

    def read_stage(name):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == input_df.dtypes
        return {
            row["doc_id"]: row for row in records(stage_df) if row["doc_id"] in texts
        }

    assert set(read_stage("quality_rules")) == set(texts) - {20}
    assert set(read_stage("near_dedup")) == set(texts) - {20, 21}
    assert (
        read_stage("substring_dedup")[22]["text"]
        == f"{random_text(22, 70)} here there {random_text(-22, 70)}"
    )
    final_docs = read_stage("decontamination")
    assert final_docs[23]["text"] == f"{random_text(23, 70)} here"
    assert [final_docs[doc_id]["text"] for doc_id in range(12)] == clean_texts
    assert all(row["n_chars"] == len(row["text"]) for row in final_docs.values())
    packed_ids = [row["doc_id"] for row in records(segments) if row["start"] == 0]
    assert sorted(packed_ids, key=str) == sorted(
        [*final_docs, -5, 1100, 1101, 1101, None], key=str
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert tuples(run(spark, tmp_path, [], "an item")[1]) == []
