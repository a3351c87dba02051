"""End-to-end pipeline tests with injected cases. The toxic words are synthetic."""

from collections import Counter

import corpus_pipeline
from subtally.llm.pieces import decode_pieces, load_vocabulary
from subtally.storage.scratch import materialize
from tests.llm.corpus import DOCUMENTS, LABELS, doc, create_documents_df, generate_text
from tests.support import add_file, collect_dicts, values

FOOTER = "subscribe to our newsletter today"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        doc(n, generate_text(120, n), source="hot" if n < 60 else "rare")
        for n in range(72)
    ]
    toxic_docs = [
        doc(n, f"{generate_text(50, n)} snarg snarg") for n in range(100, 115)
    ]
    injected_docs = [
        doc(200, f"{generate_text(50, 200)} SN4RG sn@rg"),
        doc(201, f"{generate_text(30, 201)}\n{FOOTER}"),
        doc(202, f"{generate_text(30, 202)}\n{FOOTER}!"),
        doc(203, clean_docs[0]["text"]),
        doc(204, clean_docs[1]["text"] + " with three more"),
    ]
    edge_cases = [
        doc(205, None, None, None),
        doc(206, ""),
        doc(None, generate_text(20_000, 207)),
        clean_docs[2],
    ]
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in toxic_docs)}
        for row in clean_docs + toxic_docs
    ]
    add_file(tmp_path, LABELS, labels)
    docs_df = input_df = create_documents_df(
        spark, clean_docs + toxic_docs + injected_docs + edge_cases
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs[name] = collect_dicts(docs_df)
    ids = [
        Counter(row["doc_id"] for row in rows)
        for rows in (collect_dicts(input_df), *stage_outputs.values())
    ]
    toxic, emptied, near_duplicates, over_quota, unencoded = (
        set(before - after) for before, after in zip(ids, ids[1:])
    )

    assert (toxic, emptied, near_duplicates, unencoded) == (
        {*range(100, 115), 200},
        {203},
        {2, 204},
        set(),
    )
    assert over_quota and over_quota < set(range(60))
    (deduped_doc,) = (
        row for row in stage_outputs["line_dedup"] if row["doc_id"] == 202
    )
    assert (deduped_doc["text"], deduped_doc["n_chars"]) == (
        generate_text(30, 202),
        len(generate_text(30, 202)),
    )
    assert values(decode_pieces(docs_df, load_vocabulary())) == values(
        previous_df, "doc_id", "text"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        add_file(tmp_path, table, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "ids",
        "n_tokens",
        "round_trip",
    ]
