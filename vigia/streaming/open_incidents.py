"""Track deadline usage and violation risk for open incidents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.calendar import seconds_between
from vigia.functions.expressions import percent
from vigia.functions.incident import deadline_hours, deadline_state
from vigia.models.risk import MODEL_NAME, RiskModel, is_scorable, train_risk_model
from vigia.session import run_concurrently
from vigia.sources.changes import MergeOnReadTable
from vigia.sources.store import Store
from vigia.streaming.feed import catch_up
from vigia.streaming.merges import append_if_any, get_new_rows, upsert_newest
from vigia.warehouse.silver import read_silver, to_silver

IS_OPEN = "resolvido IS NULL AND encerrado IS NULL"

_TICKET_COLUMNS = ["numero", "prioridade", "grupo_designado", "aberto"]


def _versions_table(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(store, "versoes", ["numero"])


def _scores_table(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(store, "pontuacoes", ["seq"])


def _advance_event_time(
    changes: DataFrame, previous_event_time: str | None
) -> str | None:
    latest = F.greatest(
        F.max("atualizado_em"), F.lit(previous_event_time).cast("timestamp_ntz")
    )
    return changes.agg(latest.cast("string")).first()[0]


def _with_deadline_status(tickets: DataFrame, now: str | None) -> DataFrame:
    age_seconds = seconds_between("aberto", F.lit(now).cast("timestamp_ntz"))
    used_pct = percent(age_seconds, 3600 * deadline_hours())
    return tickets.withColumns(
        {
            "idade_h": age_seconds / 3600,
            "prazo_pct": used_pct,
            "situacao": deadline_state(used_pct),
        }
    )


def update_open_list(changes: DataFrame, store: Store) -> None:
    """Apply one batch of changes to the list of open incidents.

    Closed tickets are retained in ``versoes``, so a late-arriving older version cannot reopen them.
    """
    versions = _versions_table(store)
    previous_state = store.notes("abertos")
    upsert_newest(
        versions,
        changes.select("seq", *_TICKET_COLUMNS, F.expr(IS_OPEN).alias("em_aberto")),
    )
    state = {
        "now": _advance_event_time(changes, previous_state.get("now")),
        "lote": versions.last_batch(),
    }
    if state != previous_state:
        changed = versions.changed_since(previous_state.get("lote", 0))
        tickets = changed.filter("em_aberto").select(_TICKET_COLUMNS)
        if previous_state:
            tickets = tickets.union(
                store.read("abertos")
                .join(changed, "numero", "left_anti")
                .select(_TICKET_COLUMNS)
            )
        store.save("abertos", _with_deadline_status(tickets, state["now"]), **state)
    versions.tidy()


def read_open_list(store: Store) -> DataFrame:
    """Read the open incidents. Future-dated tickets stay stored but are excluded until event time reaches them."""
    return store.read("abertos").filter("idade_h >= 0").drop("aberto")


def stream_open_deadlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live list of open incidents and their deadline usage.

    Returns one row per incident whose latest version is neither resolved nor closed, with its age in hours, that
    age as a percentage of the deadline, and a status. Age is measured against the latest event time seen, so
    replays are deterministic. Each batch also updates the age of unchanged incidents.
    """
    store = Store(spark, out_dir).child("fluxo_prazos")
    catch_up(spark, data_dir, store, update_open_list)
    return read_open_list(store)


def update_risk_scores(model: RiskModel, changes: DataFrame, store: Store) -> None:
    """Score the open versions in a batch, and record each ticket's latest ``seq``, whether open or not."""
    scores = _scores_table(store)
    versions = _versions_table(store)
    unscored = get_new_rows(scores, changes.filter(is_scorable()).filter(IS_OPEN))
    scored = model.score(to_silver(unscored, "seq", "atualizado_em")).select(
        "seq",
        "numero",
        "atualizado_em",
        "probabilidade",
        "risco",
        F.current_timestamp().alias("pontuado_em"),
    )
    writes = [
        partial(append_if_any, scores, scored),
        partial(upsert_newest, versions, changes.select("seq", "numero")),
    ]
    run_concurrently(store.spark, writes)
    scores.tidy()
    versions.tidy()


def read_live_risk_scores(store: Store) -> DataFrame:
    """Read all risk scores, with ``atual`` flagging those for a ticket's latest version."""
    latest_versions = (
        _versions_table(store).read().select("seq", F.lit(True).alias("atual"))
    )
    scores = (
        _scores_table(store)
        .read()
        .join(latest_versions, "seq", "left")
        .fillna({"atual": False})
    )
    return scores.select(
        "seq", "numero", "atualizado_em", "atual", "probabilidade", "risco"
    )


def stream_open_risk_rescore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore the deadline risk of open incidents whenever they change, e.g. on reassignment to another team.

    Returns one row per open version of a KPI-eligible incident; ``atual`` flags a ticket's latest version.
    Scores come from the risk model stored in ``out_dir``, which is trained first if it does not exist.
    """
    root = Store(spark, out_dir)
    if not root.exists(MODEL_NAME):
        train_risk_model(read_silver(spark, data_dir)).save(root)
    store = root.child("fluxo_risco")
    catch_up(spark, data_dir, store, partial(update_risk_scores, RiskModel.load(root)))
    return read_live_risk_scores(store)
