"""Turn raw documents into training tokens: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
processes the full output of the previous stage. All but the last preserve the input columns, regardless of name.

Every stage handles nulls, empty and very long texts, duplicate rows and empty input; see each stage's docstring for
details. Only ``doc_id`` and ``text`` are ever read.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from vigia.llm.corpus import read_corpus_table, read_documents
from vigia.llm.decontamination import drop_contaminated
from vigia.llm.line_dedup import drop_repeated_lines
from vigia.llm.queries import tokenize_documents, trained_toxicity_model
from vigia.llm.simhash import drop_near_duplicates
from vigia.llm.toxicity import drop_toxic
from vigia.session import build_session, new_work_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data. Null and empty texts are non-toxic."""
    return drop_toxic(docs, trained_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least 10 documents, counting duplicate rows once. Rows are kept even if left empty."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Texts without words form one cluster, as do duplicate rows."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. A null text yields no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe", bpe),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in a new subdirectory of ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:]).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
