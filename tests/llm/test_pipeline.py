"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import INSULTS
from tests.support import assert_same_rows, collect_rows
from trackmill.llm.queries import read_corpus_table
from trackmill.workspace import materialize


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, corpus):
    docs_df = read_corpus_table(spark, str(corpus.folder), "documents")
    docs_df = docs_df.union(docs_df.filter("doc_id = 4")).selectExpr(
        "*", "'mine' AS score", "'mine' AS kept", "'mine' AS row"
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            "score",
            "kept",
            "row",
        ]
        docs_df = materialize(stage(spark, docs_df, str(corpus.folder)))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )

    texts = {doc["doc_id"]: doc["text"] or "" for doc in corpus["documents"]}
    toxic_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(insult in text.lower() for insult in INSULTS)
    }
    assert id_counts["quality_rules"].keys() >= {
        doc_id for doc_id in range(355) if doc_id % 5
    }
    assert all(
        len(texts[doc_id].split()) >= 10 for doc_id in id_counts["quality_rules"]
    )
    assert id_counts["toxicity"].keys() == id_counts["quality_rules"].keys() - toxic_ids
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [4, 350, 351, 352, 353]
    )
    assert (
        id_counts["source_mix"].keys() <= id_counts["near_duplicates"].keys()
        and max(id_counts["source_mix"].values()) == 3
    )
    assert id_counts["bpe"] == id_counts["source_mix"]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in collect_rows(docs_df)
    )
    assert_same_rows(corpus.run(corpus_pipeline.run), docs_df)


def test_pipeline_handles_empty_corpus(empty_corpus):
    assert empty_corpus.run(corpus_pipeline.run) == []
