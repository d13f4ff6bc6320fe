from collections import Counter

import corpus_pipeline
from orderloom.llm.queries import toxicity_scores
from orderloom.scratch import cut_lineage
from tests.comparison import collect_sorted_rows
from tests.llm.test_near_dedup import brute_force


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = cut_lineage(stage(spark, docs_df, corpus))
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        rows_by_stage[name] = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
    id_counts = {
        name: Counter(row[0] for row in rows) for name, rows in rows_by_stage.items()
    }

    non_toxic_df = toxicity_scores(spark, corpus).filter("predicted = 0")
    assert id_counts["toxicity"] == Counter(
        doc_id for (doc_id,) in collect_sorted_rows(non_toxic_df, "doc_id")
    )

    assert id_counts["line_dedup"] == id_counts["toxicity"]
    changed_rows = set(rows_by_stage["line_dedup"]) - set(rows_by_stage["toxicity"])
    assert all(n_chars == len(text) for _, text, n_chars in changed_rows)

    groups = brute_force(list({row[:2] for row in rows_by_stage["line_dedup"]}), 5)
    assert id_counts["near_dedup"] == Counter(
        doc_id for doc_id, _, min_id in groups.elements() if doc_id == min_id
    )

    copies = Counter(rows_by_stage["mixing"])
    assert (
        set(copies) <= set(rows_by_stage["near_dedup"])
        and max(copies.values(), default=0) <= 3
    )
    if rows_by_stage["toxicity"]:
        assert (
            changed_rows
            and id_counts["near_dedup"] < id_counts["line_dedup"]
            and max(copies.values()) > 1
        )

    token_counts = collect_sorted_rows(
        corpus_pipeline.tokenise(spark, docs_df, corpus), "doc_id", "n_tokens"
    )
    assert (
        Counter(doc_id for doc_id, n_tokens in token_counts if n_tokens)
        == id_counts["mixing"]
    )


def test_pipeline_outputs_token_ids(spark, small_data):
    rows = collect_sorted_rows(
        corpus_pipeline.run(spark, small_data), "n_tokens", "token_ids"
    )
    assert rows and all(n_tokens == len(ids) > 0 for n_tokens, ids in rows)
