"""Load a folder of export files into bronze, using the same parsing and quarantine rules as for single records.

A record ends at a line break outside quotes, which depends on all preceding lines. As with any multiline CSV, the
unit of parallelism is therefore the file. Its lines are sorted with spill to disk, so it need not fit in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero
from vigia.functions.strings import matches
from vigia.operators.ranking import preceding_rows_window, cumulative_window
from vigia.session import materialize, create_small_dataframe
from vigia.sources.store import Store
from vigia.warehouse.bronze import load_bronze

_QUOTED_TEXT = '"(?:[^"]++|"")*+'


def _ends_in_quotes(line: Column) -> Column:
    """Check for an unclosed quoted field. Quotes open only at a field start, so a stray one affects only its record."""
    return matches(line, f'(?:(?:{_QUOTED_TEXT}"|(?!"))[^;]*+;)*+{_QUOTED_TEXT}')


def _file_name(path_col: str) -> Column:
    return F.url_decode(
        F.replace(F.substring_index(path_col, "/", -1), F.lit("+"), F.lit("%2B"))
    ).alias("arquivo")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble scanned text lines into non-empty CSV records with ``arquivo``, one-based ``linha`` and ``texto``.

    Each line either sets the quote state regardless of earlier lines, preserves it, or toggles it.
    """
    running_window = cumulative_window(["arquivo"], "start", "place")
    line = F.col("value")
    opens_quote = F.col("from_outside")
    stays_quoted = F.col("from_inside")
    parity_offset = F.when(
        opens_quote == stays_quoted, F.col("flips") + opens_quote.cast("int")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "place", line))).value, "\n"
    )
    return (
        lines.select(
            _file_name("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            line,
            (line.contains('"') & _ends_in_quotes(line)).alias("from_outside"),
            (~line.contains('"') | _ends_in_quotes(F.concat(F.lit('"'), line))).alias(
                "from_inside"
            ),
        )
        .withColumn(
            "flips", F.count_if(opens_quote & ~stays_quoted).over(running_window)
        )
        .withColumn(
            "ends_record",
            (
                F.col("flips")
                + or_zero(F.last(parity_offset, ignorenulls=True).over(running_window))
            )
            % 2
            == 0,
        )
        .withColumn(
            "linha",
            1
            + F.count_if("ends_record").over(
                preceding_rows_window(["arquivo"], "start", "place")
            ),
        )
        .groupBy("arquivo", "linha")
        .agg(F.regexp_replace(record_text, r"\r\z", "").alias("texto"))
        .filter("texto != ''")
    )


def load_export_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load every export file in a folder into bronze, quarantine malformed records, and report per-file statistics.

    Overwrites ``bronze``, including each row's source file and record number, and ``rejeitados``. Returns one row
    per file, computed from both tables: loaded and rejected counts, distinct tickets, records without an opening
    time, the latest opening time and the total title length.
    """
    store = Store(spark, out_dir)
    lines = spark.read.text(folder, lineSep="\n")
    load_bronze(
        materialize(assemble_records(lines)), store, origin=["arquivo", "linha"]
    )
    files = create_small_dataframe(
        spark, [(path,) for path in lines.inputFiles()], "path string"
    ).select(_file_name("path"))
    rejected_counts = (
        store.read("rejeitados")
        .groupBy("arquivo")
        .agg(F.count("*").alias("rejeitados"))
    )
    loaded_stats = (
        store.read("bronze")
        .groupBy("arquivo")
        .agg(
            F.count("*").alias("carregados"),
            F.count_distinct("numero").alias("incidentes"),
            F.count_if(F.isnull("aberto")).alias("sem_abertura"),
            F.max("aberto").alias("ultimo_aberto"),
            F.sum(F.length("descricao_resumida")).alias("caracteres"),
        )
    )
    file_stats = (
        files.join(loaded_stats, "arquivo", "left")
        .join(rejected_counts, "arquivo", "left")
        .fillna(0)
    )
    return file_stats.select(
        "arquivo", "carregados", "rejeitados", *loaded_stats.columns[2:]
    )
