import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, words
from vigia.llm import batches
from vigia.llm.batches import Words, iter_slices
from vigia.llm.corpus import extract_words

EDGE_CASE_TEXTS = [None, "", " \n", "ÀB_cD-é\x00f", "İKK 😀x", "a b"]


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.sampled_from(EDGE_CASE_TEXTS)))
def test_batch_word_splitting_matches_regex(texts):
    batch = Words.of(pa.array(texts, pa.string()))
    values = batch.values.to_pylist()
    assert [
        values[start:end] for start, end in zip(batch.bounds, batch.bounds[1:])
    ] == list(map(words, texts))


def test_spark_word_splitting_matches_regex(spark):
    rows = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .select(extract_words("text"))
        .collect()
    )
    assert [row[0] for row in rows] == list(map(words, EDGE_CASE_TEXTS))


def test_slices_preserve_values_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    texts = ["abc", None, "x" * 50, "", "defgh", "ijklm", "n"]
    slices = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts))]
    assert len(slices) > 2 and sum(slices, []) == texts
