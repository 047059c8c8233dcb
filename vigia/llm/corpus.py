"""Corpus table schemas and readers, plus the word tokenization and document key shared by all operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName
from vigia.session import ensure_parallelism
from vigia.sources.tables import to_ddl, table_path

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Matches a word in lower-cased text: a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z. Pure ASCII text uses ``lower``, which is faster and gives the same result."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: ColumnOrName) -> Column:
    """Return the lower-cased words of ``text``, or an empty array for null."""
    return F.regexp_extract_all(ascii_lower(null_to_empty(text)), F.lit(WORD), 0)


def document_key() -> Column:
    """Return ``document``, the non-null key used to join per-document results back to their source rows.

    Rows are the same document when both ``doc_id`` and ``text`` match under null-safe equality.
    Duplicate rows therefore share a key, while rows that only share an id (null or not) do not.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest the input in a ``row`` struct to avoid column name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))
