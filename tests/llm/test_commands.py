import pyarrow.parquet as pq

from herdlake.llm import queries
from herdlake.llm.__main__ import main
from tests.faults import losing_shuffle_output


def test_cli_writes_query_result(spark, sample_dir, sample_texts, tmp_path):
    main(["exact_copies", sample_dir, str(tmp_path)])
    assert pq.read_table(tmp_path / "exact_copies").num_rows == len(sample_texts)


def test_near_duplicate_clusters_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir
):
    expected = sorted(queries.near_copy_classes(spark, sample_dir).collect())
    with losing_shuffle_output(spark, after_jobs=[3, 4, 12]):
        assert (
            sorted(queries.near_copy_classes(spark, sample_dir).collect()) == expected
        )
