import re
from datetime import date, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    at,
    column,
    explain_plan,
    collect_rows,
    rows_written_since,
    run_sql,
    parquet_row_counts,
    ticket_id,
    write_table,
)
from vigia.plain_sql import load_sql
from vigia.reports.adhoc import adhoc_sql_console
from vigia.reports.daily_operations import operations_day_cards
from vigia.sources.store import Store
from vigia.streaming import dashboard, open_incidents, tickets, volume
from vigia.streaming.feed import start_feed_stream

# Each job and the last table that it writes in a batch.
JOBS = {
    tickets.stream_silver_upsert: "silver",
    tickets.stream_feed_dedup: "historico",
    volume.stream_shift_counts: "contagens",
    volume.stream_sliding_volume: "contagens",
    volume.stream_alert_storms: "tempestades",
    open_incidents.stream_open_deadlines: "abertos",
    dashboard.live_dashboard_refresh: "dias",
}


@pytest.fixture
def deliver(tmp_path, store):
    """Drop one more file of changes into a landing folder and let a stream catch up with it."""
    landing = tmp_path / "landing"
    landing.mkdir()

    def run(update, *changes):
        write_table(
            landing / f"{len(list(landing.iterdir()))}.parquet",
            "incident_feed",
            changes,
        )
        start_feed_stream(str(landing), store, update).awaitTermination()

    return run


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_a_stream_stopped_within_a_batch_resumes_exactly(
    spark, awkward_dir, store, monkeypatch, job, committed
):
    save, writes = Store.save, count(1)

    def stop_in_second_batch(target, name, rows, **notes):
        stops = name.startswith(JOBS[job]) and next(writes) == 2
        if committed or not stops:
            save(target, name, rows, **notes)
        if stops:
            raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "save", stop_in_second_batch)
        job(spark, awkward_dir, store.root)
    assert_same_rows(
        collect_rows(job(spark, awkward_dir, store.root)),
        run_sql(load_sql(job.__name__), awkward_dir),
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_compacting_between_batches_counts_nothing_twice(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr("vigia.sources.changes.BATCHES_TO_MERGE", 1)
    assert_same_rows(
        collect_rows(job(spark, awkward_dir)),
        run_sql(load_sql(job.__name__), awkward_dir),
    )


def test_a_feed_folder_is_streamed_in_place_in_any_order(
    spark, awkward_dir, tmp_path, store
):
    newest_first = sorted(
        generate_edge_case_tables(seed=1)["incident_feed"],
        key=lambda change: -change["seq"],
    )
    (tmp_path / "incident_feed.parquet").mkdir()
    for start in range(0, len(newest_first), 100):
        write_table(
            tmp_path / f"incident_feed.parquet/{start}.parquet",
            "incident_feed",
            newest_first[start:][:100],
        )
    storms = volume.stream_alert_storms(spark, str(tmp_path), store.root)
    assert_same_rows(
        collect_rows(storms), run_sql(load_sql("stream_alert_storms"), awkward_dir)
    )
    assert volume.storms_table(store.child("fluxo_tempestades")).last_batch() == 3


def test_a_feed_file_that_grew_is_caught_up_with(spark, tables, store):
    for delivered in (2, 5):
        folder = tables(incident_feed=[{"aberto": at("2026-01-01 05:59")}] * delivered)
        counts = volume.stream_shift_counts(spark, folder, store.root)
        assert counts.collect() == [(at("2026-01-01"), "Madrugada", delivered)]


def test_a_feed_folder_is_followed_from_its_first_day(spark, tmp_path, store):
    feed = tmp_path / "incident_feed.parquet"
    feed.mkdir()
    for delivered in (0, 1, 4):
        for number in range(len(list(feed.iterdir())), delivered):
            write_table(feed / f"{number}.parquet", "incident_feed", [{"seq": number}])
        assert (
            tickets.stream_feed_dedup(spark, str(tmp_path), store.root).count()
            == delivered
        )
    assert len(store.folder.names("fluxo_historico/progresso")) == 1


def test_a_running_stream_picks_up_new_deliveries(tmp_path, store):
    landing = tmp_path / "landing"
    landing.mkdir()
    running = start_feed_stream(
        str(landing), store, tickets.update_history, every="1 second"
    )
    try:
        for number in (1, 2):
            write_table(
                tmp_path / "incoming.parquet",
                "incident_feed",
                [{"seq": number, "numero": ticket_id(1)}] * 2,
            )
            (tmp_path / "incoming.parquet").rename(landing / f"{number}.parquet")
            # The first wait may end with a look at the folder that began before the file arrived.
            running.processAllAvailable()
            running.processAllAvailable()
            assert tickets.history_table(store).read().count() == number
    finally:
        running.stop()


def test_a_late_opening_unites_two_storms(store, deliver):
    first = at("2025-12-31 23:40")
    late = at("2026-01-01 00:10")
    last = at("2026-01-01 00:40")
    deliver(
        volume.update_storms,
        *({"item_configuracao": "IC1", "aberto": moment} for moment in (first, last)),
    )
    assert volume.storms_table(store).read().count() == 2
    deliver(volume.update_storms, {"item_configuracao": " IC1", "aberto": late})
    assert volume.storms_table(store).read().collect() == [("IC1", first, last, 3)]


def test_the_open_list_ages_closes_and_reopens(store, deliver):
    def change(seq, hour, number=1, **values):
        opened = {
            "prioridade": "2 - Alta",
            "aberto": at("2026-01-01 08:00") if number == 1 else None,
        }
        changed = {
            "seq": seq,
            "numero": ticket_id(number),
            "atualizado_em": at(f"2026-01-01 {hour}:00"),
        }
        deliver(open_incidents.update_open_list, opened | changed | values)
        return [
            (row.idade_h, row.situacao)
            for row in open_incidents.read_open_list(store).collect()
        ]

    assert change(1, hour=10) == [(2, "Dentro do prazo")]
    assert change(2, hour=11, number=10**9) == [(3, "≥75% do prazo")]
    assert change(4, hour=11, resolvido=at("2026-01-01 11:00")) == []
    assert change(3, hour=10) == []
    assert change(5, hour=12) == [(4, "Prazo estourado")]


@pytest.mark.parametrize(
    "update",
    [
        tickets.update_silver,
        tickets.update_history,
        volume.update_shift_counts,
        volume.update_storms,
    ],
    ids=lambda update: update.__name__,
)
def test_a_batch_writes_only_what_it_changes(store, deliver, update):
    def change(number, seq):
        opened = at("2026-01-01") + timedelta(seconds=seq)
        return {
            "seq": seq,
            "numero": ticket_id(number),
            "item_configuracao": f"IC{number}",
            "aberto": opened,
        }

    deliver(update, *(change(number, number) for number in range(100_000)))
    small_batch = [change(number, number + 10) for number in range(99_995, 100_005)]
    before = parquet_row_counts(store.root)
    deliver(update, *small_batch)
    assert 0 < rows_written_since(before, store.root) <= 25
    before = parquet_row_counts(store.root)
    deliver(update, *small_batch)
    assert parquet_row_counts(store.root) == before


def test_the_live_dashboard_moves_tickets_and_feeds_other_reports(spark, tables, store):
    exported = [{"aberto": at("2025-12-01 10:00"), "status": "exported"}] * 2
    later = at("2026-01-02")
    moved = {
        "aberto": at("2025-12-03 10:00"),
        "status": "moved",
        "atualizado_em": later,
    }
    folder = tables(incidents=exported, incident_feed=[moved, moved])
    assert column(
        dashboard.live_dashboard_refresh(spark, folder, store.root), "data", "data"
    ) == [date(2025, 12, 3)]

    stale = {
        "seq": 9,
        "numero": ticket_id(1),
        "status": "stale",
        "atualizado_em": LOADED_AT,
    }
    write_table(
        f"{folder}/incident_feed.parquet", "incident_feed", [moved, moved, stale]
    )
    assert column(
        dashboard.live_dashboard_refresh(spark, folder, store.root), "abertos", "data"
    ) == [1, 1]
    live = dashboard.live_inputs(store, folder)
    assert column(
        adhoc_sql_console(spark, live, "SELECT * FROM incidentes"), "status"
    ) == ["exported", "moved"]
    assert column(operations_day_cards(spark, live), "abertos", "data") == [1, 1]


def test_the_live_dashboard_reads_silver_once_per_recount_and_the_risk_log_once(
    spark, awkward_dir, monkeypatch
):
    save = Store.save
    read_scores = dashboard.read_risk_scores
    recounts = []
    log_reads = []

    def note_recount(target, name, rows, **notes):
        if name == "dias":
            recounts.append(explain_plan(rows))
        return save(target, name, rows, **notes)

    def note_log_read(*arguments):
        log_reads.append(arguments)
        return read_scores(*arguments)

    monkeypatch.setattr(Store, "save", note_recount)
    monkeypatch.setattr(dashboard, "read_risk_scores", note_log_read)
    dashboard.live_dashboard_refresh(spark, awkward_dir)
    assert [plan.count("/silver]") for plan in recounts] == [1, 1, 1]
    assert len(log_reads) == 1 and not any(
        "risk_log.parquet" in plan for plan in recounts
    )


def test_only_exported_rows_that_may_count_take_their_fields_into_the_join(
    spark, tables, store, monkeypatch
):
    exported = [
        {"status": "exported", "dt_carga": LOADED_AT + timedelta(microseconds=step)}
        for step in (-1, 0, 1, 1)
    ]
    changes = [
        {"status": "changed", "atualizado_em": LOADED_AT + timedelta(microseconds=step)}
        for step in (0, 0, 0, 2)
    ]
    folder = tables(incidents=exported, incident_feed=changes)
    append = dashboard.append_if_any
    plans = []

    def note_plan(table, rows):
        plans.append(explain_plan(rows))
        append(table, rows)

    monkeypatch.setattr(dashboard, "append_if_any", note_plan)
    dashboard.live_dashboard_refresh(spark, folder, store.root)
    live = adhoc_sql_console(
        spark, dashboard.live_inputs(store, folder), "SELECT * FROM incidentes"
    )
    assert column(live, "status") == ["changed", "exported", "exported", "changed"]
    assert plans and all(
        re.search(r"WHEN \(dt_carga#\d+ >= [^)]+\) THEN struct", plan) for plan in plans
    )


def test_scores_logged_between_two_batches_reach_the_live_dashboard(
    spark, tables, monkeypatch
):
    scores = [{"probabilidade": 0.8}]
    update = dashboard.update_dashboard
    folder = tables(
        incident_feed=[{"aberto": at(f"2025-12-0{day}")} for day in (1, 2, 3)],
        risk_log=scores,
    )

    def update_and_rescore(*arguments, **options):
        update(*arguments, **options)
        rescored = [
            {"numero": ticket_id(1), "probabilidade": 0.1},
            {"numero": ticket_id(2), "probabilidade": 0.9},
        ]
        write_table(f"{folder}/risk_log.parquet", "risk_log", scores + rescored)

    monkeypatch.setattr(dashboard, "update_dashboard", update_and_rescore)
    assert column(
        dashboard.live_dashboard_refresh(spark, folder), "quase_violacoes", "data"
    ) == [0, 1, 0]


def test_the_live_dashboard_takes_repeated_null_and_empty_rows(
    spark, tables, store, tmp_path
):
    # Broken rows made up for the test.
    first, second, third = (
        {"aberto": at(f"2025-12-0{day}"), "atualizado_em": at("2026-01-02")}
        for day in (1, 2, 3)
    )
    exported = [
        first | {"numero": number}
        for number in (ticket_id(1), ticket_id(1), ticket_id(2), ticket_id(3), None)
    ]
    logged = [
        (f" {ticket_id(1)} ", 0.8),
        (ticket_id(2), 0.9),
        (ticket_id(2), None),
        (None, 0.9),
        ("", 0.75),
    ]
    folder = tables(
        incidents=exported,
        risk_log=[{"numero": number, "probabilidade": p} for number, p in logged],
    )
    dashboard.live_dashboard_refresh(spark, folder, store.root)

    batches = [
        [second | {"seq": 1, "numero": ticket_id(1)}] * 2,
        [],
        [third | {"numero": ticket_id(2), "atualizado_em": None}],
        [
            third | {"numero": None},
            third | {"numero": ""},
            third | {"numero": ticket_id(3), "aberto": None},
        ],
    ]
    landing = tmp_path / "landing"
    update = partial(dashboard.update_dashboard, folder)
    landing.mkdir()
    for number, changes in enumerate(batches):
        write_table(landing / f"{number}.parquet", "incident_feed", changes)
    start_feed_stream(
        str(landing), store.child("painel_ao_vivo"), update, files_per_batch=1
    ).awaitTermination()
    days = dashboard.live_dashboard_refresh(spark, folder, store.root)
    assert days.orderBy("data").select("abertos", "quase_violacoes").collect() == [
        (1, 0),
        (4, 4),
        (3, 0),
    ]
