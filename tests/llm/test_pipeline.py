import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    documents,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from vigia.llm import queries
from vigia.llm.corpus import SCHEMAS
from vigia.session import materialize

FOOTER = random_text(900, 60)
ITEM = random_text(901, 30)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    texts = {doc_id: f"{random_text(doc_id, 400)}\n{FOOTER}" for doc_id in range(12)}
    # The insult is synthetic test data.
    texts |= {
        20: "you stupid idiot",
        21: random_text(3, 400).upper(),
        22: f"{random_text(22, 100)} {ITEM}",
        23: None,
        24: "",
    }
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(spark, tmp_path, documents=rows, benchmark=[(1, ITEM)])
    result_df = run(spark, corpus_dir, str(tmp_path / "out"))

    stage_outputs = {
        name: spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in STAGES[:-1]
    }
    assert all(dict(df.dtypes) == SCHEMAS["documents"] for df in stage_outputs.values())
    dropped_ids = [
        set(texts) - {row.doc_id for row in df.collect()}
        for df in stage_outputs.values()
    ]
    assert dropped_ids == [{20}, {20}, {20, 21, 24}, {20, 21, 22, 24}]
    clean_rows = [(doc_id, random_text(doc_id, 400)) for doc_id in range(12)]
    expected_df = queries.tokenize_documents(
        documents(spark, [*clean_rows, (23, None)])
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, small_dir):
    rows = [
        (None, None),
        (None, random_text(1, 50)),
        (1, random_text(2, 50)),
        (1, random_text(2, 50)),
        (1, random_text(3, 200_000)),
    ]
    df = input_df = with_clashing_columns(documents(spark, rows))
    for _, stage in STAGES[:-1]:
        df = materialize(stage(spark, df, small_dir))
        assert df.dtypes == input_df.dtypes
    assert (
        set(df.collect()) == set(input_df.collect())
        and STAGES[-1][1](spark, df, small_dir).count() == 4
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    "query",
    [run, queries.toxicity_scores, queries.nearest_embeddings, queries.page_texts],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
