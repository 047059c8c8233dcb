"""Find the most frequent terms in incident titles and the most distinctive terms per theme."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import REFERENCE_DAY
from vigia.functions.expressions import alias_columns, percent_above, sum_where
from vigia.functions.incident import opening_day
from vigia.operators.grids import collect_in_order
from vigia.operators.joins import broadcast_if_small
from vigia.operators.ranking import global_window, top, with_row_number
from vigia.session import checkpoint
from vigia.sources.logs import read_themed_incidents
from vigia.text.cleaning import read_titles

# Words too common to be useful in labels.
LABEL_STOP_WORDS = """
    das dos nos nas para por com sem uma que the for and with problem alert alerta incidente incident
    check error erro nao não null nan none
""".split()

LABEL_TERMS = 3

# Minimum count and percentage of a theme's titles that must contain a term for it to qualify as a label.
MIN_SUPPORT = 2
MIN_SUPPORT_PCT = 5

_TERM = "[a-z0-9à-ÿ]{3,}"


def extract_title_terms(titles: DataFrame) -> DataFrame:
    """Explode each ``descricao_resumida`` into one row per distinct term (``termo``), preserving accents."""
    tokens = F.regexp_extract_all(F.lower("descricao_resumida"), F.lit(_TERM), 0)
    term = F.col("termo")
    is_informative = ~term.isin(LABEL_STOP_WORDS) & term.rlike("[^0-9]")
    return titles.withColumn("termo", F.explode(F.array_distinct(tokens))).filter(
        is_informative
    )


def rank_terms(incidents: DataFrame) -> DataFrame:
    """Rank the title terms of ``incidents`` by document frequency. See ``top_description_terms``."""
    counts = (
        extract_title_terms(incidents)
        .groupBy("termo")
        .agg(F.count("*").alias("incidentes"))
    )
    return with_row_number(counts, [F.desc("incidentes"), "termo"])


def top_description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all title terms by the number of incidents that contain them.

    A term counts once per incident, so a pasted log cannot skew the ranking. Accents are preserved for
    readability; numeric tokens, short words and ``LABEL_STOP_WORDS`` are excluded.
    """
    return rank_terms(read_titles(spark, data_dir))


def find_distinctive_terms(title_counts: DataFrame) -> DataFrame:
    """Return the most over-represented ``terms`` for each ``tema`` in ``title_counts``.

    Falls back to a theme's most frequent terms if none meets the minimum support.
    """
    total, doc_freq = F.sum("count"), F.col("uses")
    theme_sizes = title_counts.groupBy("tema").agg(
        total.alias("titles"), F.sum(total).over(global_window()).alias("all_titles")
    )
    global_doc_freq = F.sum(doc_freq).over(Window.partitionBy("termo"))
    # The term's share in the theme minus its overall share, multiplied by both denominators for exact comparison.
    lift = doc_freq.cast("decimal(17)") * F.col("all_titles") - global_doc_freq.cast(
        "decimal(17)"
    ) * F.col("titles")
    has_min_support = (doc_freq >= MIN_SUPPORT) & (
        100 * doc_freq >= MIN_SUPPORT_PCT * F.col("titles")
    )
    scored_terms = (
        extract_title_terms(title_counts)
        .groupBy("tema", "termo")
        .agg(total.alias("uses"))
        .join(broadcast_if_small(theme_sizes), "tema")
        .withColumns(
            {
                "supported": has_min_support,
                "merit": F.when(has_min_support, lift).otherwise(doc_freq),
            }
        )
    )
    return (
        top(
            scored_terms,
            LABEL_TERMS,
            [F.desc("supported"), F.desc("merit"), "termo"],
            ["tema"],
        )
        .withColumn(
            "any_supported", F.bool_or("supported").over(Window.partitionBy("tema"))
        )
        .filter("supported = any_supported")
        .groupBy("tema")
        .agg(collect_in_order("termo").alias("terms"))
    )


def label_themes(themed_incidents: DataFrame, day: date) -> DataFrame:
    """Label each theme with its distinctive terms, and compute its volume and its trend on ``day``.

    Grouping sets compute the counts by (theme, title) and (theme, day) in a single scan of the joined incidents.
    """
    counts = checkpoint(
        themed_incidents.select("tema", "descricao_resumida", opening_day())
        .groupingSets(
            [["tema", "descricao_resumida"], ["tema", "data"]],
            "tema",
            "descricao_resumida",
            "data",
        )
        .agg(F.count("*").alias("count"), (F.grouping("data") == 0).alias("per_day"))
    )
    volume_metrics = {
        "volume": F.sum("count"),
        "no_dia": sum_where(F.col("data") == day, "count"),
        "media_dia": F.avg(F.when(F.col("data") < day, F.col("count"))),
    }
    label = F.coalesce(
        F.array_join("terms", " · "), F.format_string("Cluster %d", "tema")
    )
    is_duplicate = F.count("*").over(Window.partitionBy(label)) > 1
    unique_label = F.when(
        is_duplicate, F.format_string("%s (c%d)", label, "tema")
    ).otherwise(label)
    return (
        counts.filter("per_day")
        .groupBy("tema")
        .agg(*alias_columns(volume_metrics))
        .join(
            find_distinctive_terms(counts.filter("descricao_resumida IS NOT NULL")),
            "tema",
            "left",
        )
        .select("tema", unique_label.alias("rotulo"), *volume_metrics)
        .withColumn("tendencia_pct", percent_above("no_dia", "media_dia"))
    )


def theme_term_labels(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY
) -> DataFrame:
    """Label each theme with its three most distinctive terms, and report its volume trend on ``day``.

    Terms are ranked by how much their share of the theme's titles exceeds their share of all titles, which gives
    unnamed themes a readable label. The day's count is compared with the theme's average over earlier days.
    """
    return label_themes(read_themed_incidents(spark, data_dir), day)
