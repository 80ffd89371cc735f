"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from roadflow.llm.steps import save
from roadflow.llm.tables import SCHEMAS
from roadflow.sources.tables import table_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import make_arrow_table


def write_data_folder(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def test_each_stage_output_propagates_to_next_stage(spark, tmp_path):
    texts = {n: f"{generate_text(n, 400)}\nAll rights reserved." for n in range(30)}
    texts[40] = " | ".join(generate_text(40, 400).split())
    texts[41] = texts[1]
    texts[42] = generate_text(2, 400).replace(" the ", "\nthe ")
    rows = [
        (doc_id, text, None, "web" if doc_id and doc_id % 2 else None, 0)
        for doc_id, text in [*texts.items(), *make_edge_case_rows()]
    ]
    folder = write_data_folder(
        tmp_path, labels=[(n, 1, None) for n in [*range(10), 905]]
    )

    docs = make_documents_df(spark, rows, SCHEMAS["documents"])
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = save(stage(spark, docs, folder))
        outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }
    deduped_ids = Counter([*range(30), 905, 906, 907, 907, None])
    assert id_counts["quality_rules"] == deduped_ids + Counter([41, 42, 906])
    assert id_counts["line_dedup"] == deduped_ids + Counter([42])
    assert [row.doc_id for row in outputs["line_dedup"] if "rights" in row.text] == [0]
    for row in outputs["source_mixing"]:
        assert (row.n_chars, row.kept) == (len(row.text), "extra")
    assert id_counts["simhash_near_dedup"] == deduped_ids
    assert deduped_ids < id_counts["source_mixing"] <= deduped_ids + deduped_ids
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["source_mixing"]
    )
    assert {row.phase for row in outputs["packing"]} == set(
        range(corpus_pipeline.N_PHASES)
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).isEmpty()
