"""Incrementally update the silver table and daily metrics between full exports."""

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigia.functions.calendar import on_days
from vigia.operators.ranking import get_latest_records
from vigia.reports.daily_operations import (
    NEAR_VIOLATION,
    compute_daily_counts,
    with_comparisons,
)
from vigia.session import checkpoint
from vigia.sources.changes import MergeOnReadTable, build_ticket_range_filter
from vigia.sources.files import Folder
from vigia.sources.logs import read_forecasts, read_risk_scores
from vigia.sources.store import Store
from vigia.sources.tables import INCIDENT_FIELDS, Inputs, read_incidents, table_path
from vigia.streaming.feed import catch_up
from vigia.streaming.merges import append_if_any
from vigia.warehouse.incremental import get_affected_days
from vigia.warehouse.silver import inputs_from_silver, to_silver

_FOLDER = "painel_ao_vivo"

# Takes a risk log fingerprint and returns the scores counted in the daily metrics.
HighScoresLoader = Callable[[str], DataFrame]


def _live_silver_table(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(store, "silver", ["numero"])


def _build_silver_updates(
    silver: MergeOnReadTable, export: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the updated silver row for each ticket whose latest change is in this batch.

    If that change is no later than the export, the exported row takes precedence, even if an older change was
    already applied. Rows loaded before the batch's earliest change never take precedence, so everything but their
    join key is set to null before the join.
    """
    observation = Observation()
    fields = F.struct(*INCIDENT_FIELDS)
    key_filter = build_ticket_range_filter(
        changes.observe(
            observation, F.min("atualizado_em").cast("string").alias("earliest")
        )
    )
    may_override = F.col("dt_carga") >= F.lit(observation.get["earliest"]).cast(
        "timestamp_ntz"
    )
    stored = silver.read(key_filter).selectExpr(
        "numero", "seq AS stored_seq", "aberto AS aberto_anterior"
    )
    exported = export.filter(key_filter).select(
        "numero",
        F.when(may_override, F.col("dt_carga")).alias("dt_carga"),
        F.when(may_override, fields).alias("exported"),
    )
    current_record = F.when(
        F.col("atualizado_em") <= F.col("dt_carga"), F.col("exported")
    ).otherwise(fields)
    updates = (
        get_latest_records(changes, "numero")
        .join(stored, "numero", "left")
        .filter("stored_seq IS NULL OR seq > stored_seq")
        .join(exported, "numero", "left")
        .select("seq", "aberto_anterior", current_record.alias("live"))
    )
    return to_silver(
        updates.select("seq", "aberto_anterior", "live.*"), "seq", "aberto_anterior"
    )


def _make_high_scores_loader(spark: SparkSession, data_dir: str) -> HighScoresLoader:
    """Return a loader that caches near-violation scores across a run's batches until the risk log changes."""

    @lru_cache(maxsize=1)
    def load_high_scores(fingerprint: str) -> DataFrame:
        return checkpoint(
            read_risk_scores(spark, data_dir).filter(
                F.col("probabilidade") > NEAR_VIOLATION
            )
        )

    return load_high_scores


def _refresh_days(data_dir: str, store: Store, high_scores: HighScoresLoader) -> None:
    """Recompute the days changed in silver since the last refresh, or all days if a prediction log has changed."""
    spark = store.spark
    silver = _live_silver_table(store)
    previous_state = store.notes("dias")
    fingerprints = [
        Folder(spark, table_path(data_dir, name)).fingerprint()
        for name in ("risk_log", "forecast_log")
    ]
    state = {"lote": silver.last_batch(), "logs": fingerprints}
    if state == previous_state:
        return
    incidents, affected_days = silver.read(), None
    if previous_state.get("logs") == fingerprints:
        affected_days = get_affected_days(silver.changed_since(previous_state["lote"]))
        incidents = incidents.filter(on_days("aberto", affected_days))
    scores = high_scores(fingerprints[0])
    counts = compute_daily_counts(
        incidents,
        scores,
        pendentes=F.isnull("resolvido"),
        violacoes=F.col("kpi_violado") == 1,
    )
    if affected_days is not None:
        counts = counts.union(
            store.read("dias")
            .filter(~on_days("data", affected_days))
            .select(counts.columns)
        )
    store.save(
        "dias", with_comparisons(counts, read_forecasts(spark, data_dir)), **state
    )


def update_dashboard(
    data_dir: str,
    changes: DataFrame,
    store: Store,
    high_scores: HighScoresLoader | None = None,
) -> None:
    """Apply one batch of changes to silver and the daily metrics. ``high_scores`` can be shared across batches."""
    silver = _live_silver_table(store)
    append_if_any(
        silver,
        _build_silver_updates(silver, read_incidents(store.spark, data_dir), changes),
    )
    _refresh_days(
        data_dir, store, high_scores or _make_high_scores_loader(store.spark, data_dir)
    )
    silver.tidy()


def live_inputs(store: Store, data_dir: str) -> Inputs:
    """Return the ``data_dir`` inputs for reports or the SQL console, with incidents read from the live silver table."""
    return Inputs.of(data_dir).replacing(
        **inputs_from_silver(_live_silver_table(store.child(_FOLDER)).read())
    )


def live_dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ticket changes into a silver table bootstrapped from the export, and refresh the daily metrics.

    Returns one row per opening day with the counts of ``operations_day_cards``, the unresolved incidents
    (``pendentes``) and the violations. A ticket whose opening time is corrected moves to its new day. Other reports
    can read the same silver table through ``live_inputs``.
    """
    store = Store(spark, out_dir).child(_FOLDER)
    if not _live_silver_table(store).last_batch():
        cdc_defaults = {
            "seq": F.lit(None).cast("bigint"),
            "aberto_anterior": F.lit(None).cast("timestamp_ntz"),
        }
        _live_silver_table(store).append(
            to_silver(
                read_incidents(spark, data_dir).withColumns(cdc_defaults), *cdc_defaults
            )
        )
    high_scores = _make_high_scores_loader(spark, data_dir)
    catch_up(
        spark,
        data_dir,
        store,
        partial(update_dashboard, data_dir, high_scores=high_scores),
    )
    _refresh_days(data_dir, store, high_scores)
    card_columns = [
        "abertos",
        "criticos",
        "humanos",
        "quase_violacoes",
        "previsto",
        "media_historica",
    ]
    return store.read("dias").select("data", *card_columns, "pendentes", "violacoes")
