import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from herdlake.llm.support.execution import checkpoint_to_storage
from tests.faults import losing_shuffle_output
from tests.llm.texts import replace_random_words


def write_corpus(data_dir, sample_dir, rows, extra_column="keep"):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet").append(
        pa.field(extra_column, pa.string())
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_handles_its_injected_documents(
    spark, sample_dir, tmp_path, plain_ids
):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    source_rows = [
        row
        for row in rows
        if row["doc_id"] in clean_ids and row["lang"] == "en" and row["n_chars"] > 2000
    ]
    clean_text = " ".join(row["text"][:700] for row in source_rows[:4])
    # The spam text and the password are synthetic test data.
    injected_texts = {
        1000: clean_text,
        1001: "BUY!! NOW!! CHEAP$$$ " * 40,
        1002: clean_text.replace(" the ", " The ", 1),
        1003: replace_random_words(clean_text, 1, 2),
        1004: " ".join(row["text"][900:1500] for row in source_rows[:4])
        + " password=madeup123",
        1005: None,
        None: clean_text,
    }
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_texts.items(), (1000, clean_text)]
    ]
    data_dir = write_corpus(tmp_path, sample_dir, rows)

    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        remaining_ids.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id >= 1000").collect())
        )
    assert remaining_ids == [
        [1000, 1000, 1002, 1003, 1004],
        [1000, 1003, 1004],
        [1000, 1004],
        [1000, 1004],
    ]

    texts = dict(docs_df.select("doc_id", "text").collect())
    assert texts[1000] == clean_text and texts[1004].endswith(" [SECRET]")
    assert len(texts) > 0.7 * len(rows)
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    token_counts = dict(chunks_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in texts.items()
    }


def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir):
    expected = sorted(corpus_pipeline.run(spark, sample_dir).collect())
    with losing_shuffle_output(spark, after_jobs=range(3, 45, 4)):
        assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == expected


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, sample_dir, [])).collect()
        == []
    )
