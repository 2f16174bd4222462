"""End-to-end tests for the pipeline from raw documents to packed sequences. All texts are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from folioguard.llm.steps import store
from folioguard.llm.tables import TABLE_SCHEMAS, read_corpus_table
from tests.llm.support import generate_text, with_colliding_columns, split_words
from tests.support import make_arrow_table, collect_records


def write_tables(folder, documents, labels) -> str:
    for table, rows in {"documents": documents, "labels": labels}.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[table], rows), folder / f"{table}.parquet"
        )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {n: generate_text(n) for n in range(40)}
    spam = {n: f"BUY{n} !!! " * 30 for n in range(40, 70)}
    rewrapped = clean[2].replace(" ", "\n", 30)
    edge_cases = {
        70: clean[0],
        71: f"{clean[1]}\n{generate_text(71)}",
        72: rewrapped,
        73: None,
        74: "",
        75: generate_text(75, 20_000),
    }
    texts = [*(clean | spam | edge_cases).items(), (3, clean[3])]
    documents = [(n, text, None, ("a", "b", None)[n % 3], None) for n, text in texts]
    folder = write_tables(
        tmp_path, documents, [(n, int(n not in spam), 0) for n in range(76)]
    )

    df = with_colliding_columns(read_corpus_table(spark, folder, "documents"))
    outputs = {}
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = store(stage(spark, df, folder))
        outputs[name] = collect_records(df)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["quality"].keys() == clean.keys() | edge_cases.keys()
    assert id_counts["quality"] - id_counts["line_dedup"] == {70: 1}
    assert [row["text"] for row in outputs["line_dedup"] if row["doc_id"] == 71] == [
        generate_text(71)
    ]
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {72: 1, 3: 1}
    deduped_words, mixed_words = (
        sum(len(split_words(row["text"])) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert (
        mixed_words == int(1.5 * deduped_words)
        and max(id_counts["mixing"].values()) == 2
    )
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["mixing"])
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["start"] == 0)
        == id_counts["mixing"]
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).count() == 0
