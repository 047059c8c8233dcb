"""Queries that run each operator on its full table with default parameters and summarize the results as audit rows.

Texts, tokens and lists appear as lowercase SHA-256 digests, so that two runs can be compared without copying data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName
from vigia.llm.bpe import BpeTokenizer
from vigia.llm.chat_trees import build_conversation_trees, decode_conversations
from vigia.llm.corpus import null_to_empty, read_corpus_table, read_documents
from vigia.llm.decontamination import find_contamination
from vigia.llm.html_extraction import BlockTree, extract_main_text
from vigia.llm.licenses import distinct_labels, scan_licenses
from vigia.llm.line_dedup import find_repeated_lines
from vigia.llm.neighbours import GraphIndex
from vigia.llm.sharding import build_shard_manifest, with_shards
from vigia.llm.simhash import find_near_duplicate_groups
from vigia.llm.toxicity import THRESHOLD, ToxicityModel
from vigia.session import ensure_parallelism

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
QUERY_EVERY = 100


def _digest(text: ColumnOrName) -> Column:
    return F.sha2(text, 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and item overlap with the benchmark, and a contamination flag."""
    overlap = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        _digest(items).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license name (``base``) matches, all matched labels and highest confidence score."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    name_matches = F.filter("matches", lambda match: match.kind == "name")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches.start).alias("first_word"),
        F.array_max(name_matches.start).alias("last_word"),
        F.array_join(distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``token_ids``.

    Null text is treated as empty and has no tokens. Rows are encoded independently and without truncation; other
    columns are ignored.
    """
    round_trip = BpeTokenizer.load(DOCUMENT_TOKENIZER, tokenizer_dir).round_trip("text")
    return documents.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        F.size("trip.token_ids").cast("bigint").alias("n_tokens"),
        _digest(F.array_join(F.col("trip.token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest("trip.decoded").alias("decoded_sha256"),
        "trip.token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def compute_chat_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return sizes and digests of each conversation's turns and loss-mask text, decoded from the prefix trees."""
    tokenizer = BpeTokenizer.load(CHAT_TOKENIZER, tokenizer_dir)
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return decode_conversations(
        build_conversation_trees(turns, tokenizer), tokenizer
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        _digest("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "tree_id",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as 16 hex digits and the smallest ``doc_id`` in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def repeated_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text.

    A line is dropped if it appears in at least ten documents.
    """
    stripped = find_repeated_lines(read_documents(spark, data_dir))
    return stripped.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        _digest(null_to_empty("text")).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return true for the one third of ids whose labels are held out for evaluation. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def trained_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on all labelled documents that are not held out."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and prediction (1 if the score meets the threshold)."""
    score = trained_toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards.

    The sharding strategy (``law``) balances byte size and makes no guarantee about placement when shards are added,
    so ``grown_shard`` is null.
    """
    manifest = build_shard_manifest(with_shards(read_documents(spark, data_dir)))
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = ensure_parallelism(read_corpus_table(spark, data_dir, "pages"), "page_id")
    extracted = pages.select(
        "page_id",
        "url",
        extract_main_text("html", BlockTree.default(spark)).alias("text"),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
