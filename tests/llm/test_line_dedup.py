import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, sorted_rows, run_sql, with_clashing_columns
from tests.support import assert_same_rows, collect_rows
from vigia.llm.line_dedup import (
    LineIndex,
    drop_repeated_lines,
    find_repeated_lines,
    hash_lines,
    strip_known_lines,
)
from vigia.llm.plain_sql import REPEATED_LINE_COUNTS
from vigia.llm.queries import repeated_line_counts


def test_query_matches_reference_sql(spark, many_partitions, medium_dir):
    expected = run_sql(REPEATED_LINE_COUNTS, medium_dir)
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(collect_rows(repeated_line_counts(spark, medium_dir)), expected)


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    cases = [
        (1, "Menu\nown\n\n menu\t\r", "own\n"),
        (2, "MENU", ""),
        (None, "menu\nÉ\n \nthrice\nthrice\nthrice", "É\n \nthrice\nthrice\nthrice"),
        (2, "é\n \nmenu", "é\n "),
        (3, "é\n \n menu", "é\n \n menu"),
        *[(4, "repeated row", "repeated row")] * 3,
        (5, None, None),
        (6, "", ""),
        (7, long_text.replace("\n", "\nmenu\n"), long_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [case[:2] for case in cases])
    ).withColumn("n_chars", F.lit(-1))
    result = drop_repeated_lines(docs_df, min_documents=3)
    expected = [
        (doc_id, deduped, -1 if deduped == text else len(deduped), "row")
        for doc_id, text, deduped in cases
    ]
    assert result.dtypes == docs_df.dtypes
    assert sorted_rows(
        result.select("doc_id", "text", "n_chars", "row").collect()
    ) == sorted_rows(expected)


def test_empty_table(spark):
    assert find_repeated_lines(documents(spark, [])).collect() == []


def test_runs_are_sorted_compacted_and_persisted_across_sessions(spark, tmp_path):
    def make_batch(batch_id):
        return documents(
            spark,
            [
                (
                    batch_id,
                    f"everywhere\nown {batch_id}\npair {batch_id // 2}\nthird {batch_id % 2}",
                )
            ],
        )

    def open_index():
        return LineIndex(spark, str(tmp_path), min_documents=3, runs_per_level=2)

    levels = []
    for batch_id in (0, 1, 2, 2, 3, 4):
        open_index().add(f"day {batch_id}", hash_lines(make_batch(batch_id)))
        levels.append([run.level for run in open_index().runs])
    assert levels == [[0], [1], [1, 0], [1, 0], [2], [2, 0]]
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes",
        *(run.name for run in open_index().runs),
    }
    for file in tmp_path.glob("*/*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert pq.read_table(tmp_path / open_index().runs[-1].name).num_rows == 3
    assert (
        strip_known_lines(make_batch(0), open_index()).first().text == "own 0\npair 0"
    )
    with pytest.raises(ValueError):
        LineIndex(spark, str(tmp_path), min_documents=5)
