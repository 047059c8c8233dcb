"""Remove lines shared by many documents, using an LSM-tree index of sorted runs (O'Neil et al., 1996).

A run is a Parquet table of line hashes and their document counts, sorted by hash within each file. Each batch of
documents is filtered against known boilerplate with a sort-merge anti join, and the remaining lines are written as
a level-0 run. A full level is compacted into a single run at the next level, so write amplification is
logarithmic, and adding a batch never rereads earlier documents.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero
from vigia.llm.corpus import ascii_lower, document_key, with_document_key, null_to_empty
from vigia.operators.joins import broadcast_if_small, join_skewed
from vigia.session import materialize, new_work_dir, create_small_dataframe
from vigia.sources.files import Folder

MIN_DOCUMENTS = 10
MIN_LENGTH = 1
RUNS_PER_LEVEL = 3
BATCHES = 4

_WHITESPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "line_hash binary, documents bigint"


def hash_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``document``, ``position`` and a 128-bit ``line_hash`` for each normalized line.

    Normalization trims ASCII whitespace and lowercases A-Z. Lines left with fewer than ``min_length`` code points
    are skipped.
    """
    lines = F.posexplode(F.split(ascii_lower(null_to_empty("text")), "\n")).alias(
        "position", "line"
    )
    line_key = F.btrim("line", F.lit(_WHITESPACE))
    # Compute the document key in a separate projection, or Spark would rehash the whole text for every line.
    filtered = (
        documents.select(document_key(), "text")
        .select("document", lines)
        .filter(F.length(line_key) >= min_length)
    )
    return filtered.select(
        "document", "position", F.unhex(F.md5(line_key)).alias("line_hash")
    )


@dataclass(frozen=True)
class Run:
    name: str
    level: int


class LineIndex:
    """An index of line hashes, persisted in ``folder`` across sessions. Supports one writer at a time.

    A small versioned manifest lists the live runs and committed batches. It is written last, so an interrupted
    batch never becomes visible, and a redelivered batch is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        self._spark = spark
        self._path = folder
        self._folder = Folder(spark, folder)
        self._min_documents = min_documents
        self._runs_per_level = runs_per_level
        manifests = [
            name for name in self._folder.names("notes") if name.endswith(".json")
        ]
        state = self._folder.read_json(f"notes/{manifests[-1]}") if manifests else {}
        if state.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"The index in {folder} counts lines up to {state['min_documents']} documents."
            )
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self.runs = [Run(**run) for run in state.get("runs", [])]
        self.batches = state.get("batches", [])

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Add a batch of ``hash_lines`` output. Its documents must not appear in any other batch."""
        if batch_id in self.batches:
            return
        counts = lines.groupBy("line_hash").agg(
            F.count_distinct("document").alias("documents")
        )
        boilerplate = self._read(self.runs).filter(
            F.col("documents") >= self._min_documents
        )
        runs = [
            *self.runs,
            self._write(
                counts.join(boilerplate.hint("merge"), "line_hash", "left_anti"),
                level=0,
            ),
        ]
        obsolete_runs = []
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._runs_per_level
        ):
            runs = [
                *runs[: -len(level_runs)],
                self._write(self._merge(level_runs), level_runs[0].level + 1),
            ]
            obsolete_runs += level_runs
        batches = [*self.batches, batch_id]
        state = {
            "min_documents": self._min_documents,
            "runs": [asdict(run) for run in runs],
            "batches": batches,
        }
        self._folder.write_json(f"notes/{len(batches):09d}.json", state)
        self.runs, self.batches = runs, batches
        for run in obsolete_runs:
            self._folder.discard(run.name)

    def boilerplate(self) -> DataFrame:
        """Return the ``line_hash`` of each line found in at least ``min_documents`` documents across all batches."""
        return (
            self._merge(self.runs)
            .filter(F.col("documents") >= self._min_documents)
            .select("line_hash")
        )

    def _read(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return create_small_dataframe(self._spark, [], _RUN_SCHEMA)
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self._path}/{run.name}" for run in runs)
        )

    def _merge(self, runs: list[Run]) -> DataFrame:
        return (
            self._read(runs)
            .groupBy("line_hash")
            .agg(F.sum("documents").alias("documents"))
        )

    def _write(self, counts: DataFrame, level: int) -> Run:
        run = Run(self._folder.new_name(f"level-{level}"), level)
        counts.sortWithinPartitions("line_hash").write.parquet(
            f"{self._path}/{run.name}"
        )
        return run


def _strip_lines(documents: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """Return each ``row`` and its ``text`` without boilerplate. Only dropped line positions are joined to the texts."""
    flagged = join_skewed(
        lines,
        index.boilerplate().withColumn("drop", F.lit(True)),
        "line_hash",
        spread="document",
    )
    drop_positions = (
        flagged.filter("drop")
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    joined = with_document_key(documents).join(
        broadcast_if_small(drop_positions), "document", "left"
    )
    joined = joined.select(
        "row", "dropped", F.split(null_to_empty("row.text"), "\n").alias("lines")
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.col("lines")[position]), "\n"
    )
    return joined.select(
        "row",
        F.size("lines").cast("bigint").alias("n_lines"),
        or_zero(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
        F.when(F.isnull("dropped"), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
    )


def _to_documents(stripped: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    row_schema = stripped.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").try_cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return stripped.select(row.alias("row")).select("row.*")


def strip_known_lines(
    documents: DataFrame, index: LineIndex, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove boilerplate lines from ``documents`` using an existing ``index``, for incremental loads."""
    return _to_documents(
        _strip_lines(documents, hash_lines(documents, min_length), index)
    )


def find_repeated_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    batches: int = BATCHES,
) -> DataFrame:
    """Strip lines found in at least ``min_documents`` documents from each row of ``documents`` (doc_id, text).

    All documents are hash-partitioned into ``batches`` and indexed before any is stripped. A repeated line is thus
    removed everywhere, including its first occurrence, and the batch count only affects shuffle size. Returns the
    full input ``row``, the original ``n_lines``, ``n_dropped`` and the remaining ``text``.

    Null or empty text counts as one empty line and is unchanged. Text with all lines removed becomes empty. Long
    texts are not truncated. A line counts once per document. Duplicate rows also count once, but each produces an
    output row. Rows with a null ``doc_id`` are identified by their text. Empty input returns no rows.
    """
    spark = documents.sparkSession
    lines = materialize(hash_lines(documents, min_length))
    index = LineIndex(spark, new_work_dir(spark), min_documents)
    batch_col = F.pmod(F.xxhash64("document"), batches)
    for batch in range(batches):
        index.add(f"batch-{batch}", lines.filter(batch_col == batch))
    return _strip_lines(documents, lines, index)


def drop_repeated_lines(documents: DataFrame, **options: int) -> DataFrame:
    """Apply ``find_repeated_lines``, preserving all rows and columns and updating ``n_chars`` for changed rows."""
    return _to_documents(find_repeated_lines(documents, **options))
