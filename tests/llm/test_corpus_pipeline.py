import corpus_pipeline
from newsloom.storage import materialize
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    rows = [
        *edge_case_rows(),
        (20, random_text(20, 200), "en", "a"),
        (21, random_text(20, 200).replace(" ", "  "), "en", "a"),
        (22, random_text(20, 200) + " and a little more", "en", "b"),
        (23, random_text(23, 200).upper(), "en", "b"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    ids_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        ids_by_stage[name] = as_multiset(docs.select("doc_id"))

    assert ids_by_stage["quality_rules"] == as_multiset(
        zip([None, 4, 4, 5, 5, -6, 7, 20, 21, 22])
    )
    assert ids_by_stage["exact_dedup"] == ids_by_stage["quality_rules"] - as_multiset(
        zip([4, 20])
    )
    assert ids_by_stage["near_dedup"] == ids_by_stage["exact_dedup"] - as_multiset(
        zip([22])
    )
    assert all(
        ids_by_stage["source_mix"][(doc_id,)] == 3 for doc_id in (None, 4, -6, 21)
    )
    assert (
        as_multiset(docs.filter("piece = 0").select("doc_id"))
        == ids_by_stage["source_mix"]
    )


def test_empty_corpus_returns_empty_layout(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
