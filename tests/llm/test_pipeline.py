import corpus_pipeline
from reelforge.llm.tables import SCHEMAS
from reelforge.sources.values import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_words


def write_corpus(spark, data_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grumblewort" is a synthetic toxic term.
    texts = {
        n: " ".join(generate_words(80, n)) + " grumblewort" * 3 * (n < 30)
        for n in range(200)
    }
    texts |= {300: texts[50].replace(" ", "\n"), 301: texts[51] + " and more"}
    rows = [
        (n, text, "en", "src1" if n % 10 == 0 else "src0") for n, text in texts.items()
    ]
    write_corpus(
        spark,
        tmp_path,
        rows + EDGE_CASE_DOCUMENTS,
        [(n, 1, int(n < 30)) for n in range(200)],
    )

    docs_df, removed_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids[name] = {row.doc_id for row in input_df.collect()} - {
            r.doc_id for r in docs_df.collect()
        }
        assert name == "packing" or docs_df.dtypes == input_df.dtypes

    assert removed_ids["toxicity"] == set(range(30))
    assert removed_ids["exact_dedup"] == {300, 902}
    assert removed_ids["near_dedup"] == {301}
    assert 25 < len(removed_ids["mixing"]) < 45 and all(
        n % 10 for n in removed_ids["mixing"]
    )
    assert removed_ids["packing"] == set() and "sequence_id" in docs_df.columns


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "offset" in packed_df.columns
