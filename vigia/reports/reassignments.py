"""Ticket reassignments between teams and their impact on resolution time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import seconds_between
from vigia.functions.expressions import percent, integer_divide
from vigia.operators.quantiles import exact_quantiles
from vigia.operators.ranking import global_window, get_latest_records
from vigia.reports.base import is_valid_resolution
from vigia.session import checkpoint
from vigia.sources.tables import read_table

# Maximum consecutive changes of a ticket per window partition. Bounds the sort for frequently edited tickets.
CHANGES_PER_STRETCH = 100_000


def count_reassignments_per_ticket(feed: DataFrame) -> DataFrame:
    """Count reassignments (``trocas``) per ``numero``, first within chunks of changes, then across chunk boundaries."""
    team = F.col("grupo_designado")
    chunk = integer_divide("seq", CHANGES_PER_STRETCH).alias("stretch")
    chunk_window = Window.partitionBy("numero", "stretch").orderBy("seq")
    ticket_window = Window.partitionBy("numero").orderBy("stretch")
    boundary_teams = [
        F.min_by(team, "seq").alias("first"),
        F.max_by(team, "seq").alias("last"),
    ]
    return (
        feed.filter(team.isNotNull())
        .select("numero", chunk, "seq", team)
        .distinct()
        .withColumn("moved", team != F.lag(team).over(chunk_window))
        .groupBy("numero", "stretch")
        .agg(F.count_if("moved").alias("moves"), *boundary_teams)
        .withColumn("moved", F.col("first") != F.lag("last").over(ticket_window))
        .groupBy("numero")
        .agg((F.sum("moves") + F.count_if("moved")).alias("trocas"))
    )


def compute_reassignment_costs(feed: DataFrame) -> DataFrame:
    """Compute ``ticket_reassignments`` from the given feed rows."""
    with_end_time = feed.withColumn("resolvido", F.coalesce("resolvido", "encerrado"))
    with_hours = with_end_time.withColumn(
        "horas", seconds_between("aberto", "resolvido") / 3600
    )
    resolution_times = get_latest_records(
        with_hours.select(
            "numero",
            "seq",
            F.when(is_valid_resolution(), F.col("horas")).alias("horas"),
        ),
        "numero",
    )
    tickets = checkpoint(
        resolution_times.join(count_reassignments_per_ticket(feed), "numero", "left")
        .drop("numero")
        .fillna({"trocas": 0})
    )
    stats = tickets.groupBy("trocas").agg(
        F.count("*").alias("incidentes"),
        percent(F.count("*"), F.sum(F.count("*")).over(global_window())).alias("pct"),
        F.count("horas").alias("resolvidos"),
        F.avg("horas").alias("media_h"),
    )
    baseline_hours = F.max(F.when(F.col("trocas") == 0, F.col("media_h"))).over(
        global_window()
    )
    medians = exact_quantiles(tickets, ["trocas"], "horas", {"mediana_h": 0.5})
    cost_per_reassignment = F.try_divide(F.col("media_h") - baseline_hours, "trocas")
    return stats.join(medians, "trocas", "left").withColumn(
        "custo_por_troca_h", cost_per_reassignment
    )


def ticket_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and time cost of ticket reassignments in the feed, to evaluate initial routing.

    Returns one row per reassignment count (``trocas``): ticket count and percentage, resolved count, mean and median
    resolution hours, and the extra mean hours per reassignment compared with tickets that were never reassigned.
    """
    return compute_reassignment_costs(read_table(spark, data_dir, "incident_feed"))
