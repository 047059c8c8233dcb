"""Test approximate and sampled reports, plus parameters and edge cases not covered by the SQL comparison tests."""

from datetime import date, timedelta

import pandas as pd
import pytest

from tests.brute_force import run_reference_sql
from tests.support import at, column, run_sql, ticket_id
from vigia.cli import main
from vigia.plain_sql import load_sql
from vigia.reports.adhoc import StatementRefused, adhoc_sql_chart, adhoc_sql_console
from vigia.reports.base import dashboard_incident_base
from vigia.reports.daily_operations import open_backlog_daily, operations_day_cards
from vigia.reports.durations import duration_percentiles_approx, duration_scatter_sample
from vigia.reports.handover import shift_handover_list
from vigia.reports.reassignments import ticket_reassignments
from vigia.reports.reliability import failing_items_approx
from vigia.reports.risk import risk_score_normalise, risk_work_queue
from vigia.reports.search import incident_search_export
from vigia.reports.slicer_cards import dashboard_slicer_cards
from vigia.reports.volume_jump import volume_jump_attribution, volume_level_shifts

OPENED = at("2025-12-01 10:00")


@pytest.mark.parametrize(
    ("ratios", "unit"),
    [
        ([60] * 20, 60),
        ([60] * 19, 1),
        ([3600] * 20, 3600),
        ([1] * 10 + [14] * 10, 1),
        ([1] * 10 + [15] * 10, 60),
    ],
)
def test_duration_unit_is_inferred(spark, tables, ratios, unit):
    resolved_incidents = [
        {
            "aberto": OPENED,
            "resolvido": OPENED + timedelta(seconds=2 * ratio),
            "duracao": 2,
        }
        for ratio in ratios
    ]
    base_df = dashboard_incident_base(
        spark, tables(incidents=[{"duracao": 3600}, *resolved_incidents])
    )
    assert (
        set(column(base_df, "fator")) == {unit} and column(base_df, "horas")[0] == unit
    )


def test_risk_score_scale_is_inferred_per_load(spark, tables):
    fractions = [{"probabilidade": 0.6}] * 10 + [{"probabilidade_texto": "12,3455"}]
    percentages = [
        {"probabilidade": value, "dt_carga": OPENED} for value in [0.6] * 9 + [90]
    ]
    scores_df = risk_score_normalise(spark, tables(risk_log=fractions + percentages))
    assert column(scores_df, "exibido", "seq") == ["60,0%"] * 10 + ["1.234,6%"] + [
        "0,6%"
    ] * 9 + ["90,0%"]
    assert column(scores_df, "faixa", "seq")[9:12] == ["Médio", "Crítico", "Baixo"]


def test_scatter_sample_is_uniform_and_deterministic(spark, tables):
    incidents = [
        {"numero": ticket_id(number), "duracao": number} for number in range(1, 20_001)
    ]
    predictions = [{"duracao_prevista": 60.0}] * len(incidents)
    sample, reversed_input_sample = (
        column(
            duration_scatter_sample(
                spark, tables(incidents=rows, duration_log=predictions)
            ),
            "real_h",
        )
        for rows in (incidents, incidents[::-1])
    )
    assert sample == reversed_input_sample and len(set(sample)) == 4000
    assert (
        max(
            abs(hours * 3600 / 20_000 - index / 4000)
            for index, hours in enumerate(sample)
        )
        < 0.04
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_dir):
    incidents_pdf = (
        run_reference_sql("silver_incidents", medium_dir)
        .dropna(subset=["grupo_designado", "aberto"])
        .query("duracao > 0")
    )
    rollup_pdf = pd.concat(
        [
            incidents_pdf.assign(mes=incidents_pdf.aberto.dt.strftime("%Y-%m")),
            incidents_pdf.assign(mes="todos"),
        ]
    )
    groups = rollup_pdf.groupby(["grupo_designado", "mes"]).duracao
    percentile_rows = duration_percentiles_approx(spark, medium_dir).collect()
    assert len(percentile_rows) == len(groups)
    for team, month, n, *estimates in percentile_rows:
        durations = groups.get_group((team, month))
        assert n == len(durations) and set(estimates) <= set(durations)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = (durations < estimate).sum() + 1
            max_rank = (durations <= estimate).sum()
            assert (
                min_rank - 0.002 * n - 1 <= probability * n <= max_rank + 0.002 * n + 1
            )


def test_approx_distinct_item_count_is_within_five_percent(spark, medium_dir):
    failures_pdf = pd.DataFrame(
        run_sql(
            load_sql("asset_openings").replace("input_rows", "incidents"), medium_dir
        )
    )
    days = failures_pdf.aberto.dt.date
    estimates = failing_items_approx(spark, medium_dir).collect()
    assert sorted(row.data for row in estimates) == sorted(set(days))
    for day, incident_count, item_count in estimates:
        window_items = failures_pdf.item[days.between(day - timedelta(days=29), day)]
        assert incident_count == len(window_items) and abs(
            item_count - window_items.nunique()
        ) <= max(0.05 * window_items.nunique(), 2)


def test_backlog_tracks_open_and_overdue_incidents_across_days(spark, tables):
    incidents = [
        {
            "aberto": OPENED,
            "prioridade": "4 - Baixa",
            "resolvido": OPENED + timedelta(days=2),
        },
        {"aberto": OPENED, "prioridade": "unknown"},
        {
            "aberto": OPENED + timedelta(days=3),
            "prioridade": "2 - Alta",
            "encerrado": OPENED,
        },
    ]
    backlog_df = (
        open_backlog_daily(spark, tables(incidents=incidents))
        .orderBy("data")
        .drop("data")
    )
    assert backlog_df.collect() == [
        (2, 0, 2, 0),
        (0, 0, 2, 1),
        (0, 1, 1, 0),
        (1, 1, 1, 0),
    ]


def test_level_shift_is_detected_and_attributed_across_year_boundary(spark, tables):
    start_ts = at("2023-12-01 10:00")
    shift_date = date(2024, 1, 1)
    baseline_incidents = [
        {"aberto": start_ts + timedelta(days=day), "produto": "old"}
        for day in range(70)
    ]
    extra_incidents = [
        {**incident, "produto": "new"} for incident in baseline_incidents[31:]
    ] * 4
    input_dir = tables(incidents=baseline_incidents + extra_incidents)
    assert volume_level_shifts(spark, input_dir).collect() == [(shift_date, 1, 5, 400)]
    products_df = (
        volume_jump_attribution(spark, input_dir, month=shift_date)
        .where("dimensao = 'produto'")
        .orderBy("valor")
    )
    assert products_df.select(
        "antes", "durante", "depois", "explicado_pct"
    ).collect() == [
        (0, 124, 32, 100),
        (31, 31, 8, 0),
    ]


@pytest.mark.parametrize("quiet_days", [10, 90])
def test_level_shift_near_series_boundary_is_detected_on_exact_date(
    spark, tables, quiet_days
):
    days = [at("2025-01-01 10:00") + timedelta(days=day) for day in range(100)]
    input_dir = tables(
        incidents=[{"aberto": day} for day in days * 10 + days[quiet_days:] * 40]
    )
    assert volume_level_shifts(spark, input_dir).collect() == [
        (days[quiet_days].date(), 10, 50, 400)
    ]


def test_slicers_filter_incidents_and_risk_scores(spark, tables):
    incidents = [
        {"aberto": OPENED, "prioridade": "2 - Alta", "grupo_designado": "A"},
        {"aberto": OPENED, "prioridade": "alta", "grupo_designado": "B"},
        {
            "aberto": at("2025-12-01 20:00"),
            "prioridade": "4 - Baixa",
            "grupo_designado": "A",
        },
    ]
    input_dir = tables(
        incidents=incidents,
        risk_log=[{"probabilidade": score} for score in (0.8, 0.9, 0.95, 1.0)],
    )
    cards_df = operations_day_cards(spark, input_dir, teams=["A"]).select(
        "abertos", "criticos", "risco_critico"
    )
    queue_df = risk_work_queue(
        spark, input_dir, priorities=["P1", "P2"], shifts=["Manhã"]
    )
    assert cards_df.collect() == [(2, 1, 1)] and column(queue_df, "posicao") == [2, 1]
    assert risk_work_queue(spark, input_dir, teams=[]).count() == 4
    assert set(
        column(shift_handover_list(spark, input_dir, shifts=["Noite"]), "numero")
    ) == {ticket_id(3)}


def test_cards_fall_back_to_full_history_only_on_empty_day(spark, tables):
    input_dir = tables(
        incidents=[{"aberto": OPENED}, {"aberto": OPENED - timedelta(days=1)}, {}]
    )

    def get_overall_card(**options):
        cards_df = dashboard_slicer_cards(spark, input_dir, **options).where(
            "turno = 'Todos'"
        )
        return tuple(cards_df.select("dia_vazio", "abertos").first())

    assert [
        get_overall_card(),
        get_overall_card(fall_back=False),
        get_overall_card(day=OPENED.date()),
    ] == [(True, 3), (True, 0), (False, 1)]


def test_reassignment_count_handles_nulls_duplicates_and_chunk_boundaries(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("vigia.reports.reassignments.CHANGES_PER_STRETCH", 2)
    closed_ticket = {
        "status": "Encerrado",
        "aberto": OPENED,
        "encerrado": OPENED + timedelta(hours=9),
    }
    teams = ["A", "A", None, "B", "A"]
    changes = [
        closed_ticket | {"seq": seq, "numero": "x", "grupo_designado": team}
        for seq, team in enumerate(teams)
    ]
    never_reassigned = closed_ticket | {
        "seq": 9,
        "resolvido": OPENED + timedelta(hours=1),
    }
    result_df = ticket_reassignments(
        spark, tables(incident_feed=[*changes[::-1], changes[3], never_reassigned])
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 50, 1, 1, 1, None),
        (2, 1, 50, 1, 9, 9, 4),
    ]


def test_search_applies_parameterised_filters(spark, tables):
    incidents = [
        {
            "aberto": OPENED,
            "grupo_designado": "O'Team",
            "descricao_resumida": "CONEXÃO (50%)",
        },
        {"aberto": OPENED, "descricao_resumida": "conexao 50"},
        {"aberto": OPENED - timedelta(days=1)},
    ]
    input_dir = tables(incidents=incidents)
    empty_filters = {"priorities": [], "shifts": [], "text": ""}

    def search_ids(**filters):
        return column(
            incident_search_export(spark, input_dir, **empty_filters | filters),
            "numero",
        )

    assert (
        len(search_ids()) == 3 and len(search_ids(day=date(2025, 12, 1), days=1)) == 2
    )
    assert (
        search_ids(text="conexão (50%)")
        == search_ids(teams=["O'Team"])
        == [ticket_id(1)]
    )


def test_console_queries_all_views(spark, small_dir):
    incident_count = len(run_reference_sql("silver_incidents", small_dir))
    read_only_query = "WITH t AS (SELECT * FROM incidentes WHERE numero != 'DROP TABLE x; update') SELECT count(*) FROM t;"
    assert (
        adhoc_sql_console(spark, small_dir, read_only_query).first()[0]
        == incident_count
    )
    assert (
        sum(column(adhoc_sql_console(spark, small_dir), "incidentes", "tema"))
        == incident_count
    )
    assert ("temas", "tema", "bigint") in adhoc_sql_console(
        spark, small_dir, "SELECT * FROM colunas"
    ).collect()


def test_chart_falls_back_to_row_count_without_numeric_measure(spark, tables):
    input_dir = tables(
        incidents=[{"status": status} for status in ("b", "a", "b", None)]
    )
    count_chart_df = adhoc_sql_chart(spark, input_dir, "SELECT status FROM incidentes")
    assert sorted(count_chart_df.collect()) == [("a", 1, 2), ("b", 2, 1)]
    numeric_chart_df = adhoc_sql_chart(
        spark, input_dir, "SELECT tem_pai, count(*) FROM incidentes GROUP BY 1"
    )
    assert numeric_chart_df.collect() == [("0", 4, 1)]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM text.`{file}`",
        "SELECT (SELECT max(value) FROM text.`{file}`) FROM incidentes",
        "WITH temas AS (SELECT * FROM text.`{file}`) SELECT * FROM temas",
        "SELECT * FROM IDENTIFIER('text.`{file}`')",
        "SELECT * FROM incidentes WHERE EXISTS (SELECT 1 FROM private_view)",
    ],
)
def test_console_rejects_reads_outside_allowed_views(
    spark, empty_dir, tmp_path, statement
):
    (tmp_path / "private").write_text("not for analysts")
    spark.range(1).createOrReplaceTempView("private_view")
    with pytest.raises(StatementRefused, match="only read"):
        adhoc_sql_console(spark, empty_dir, statement.format(file=tmp_path / "private"))


def test_console_allows_inline_tables_and_table_valued_functions(spark, empty_dir):
    statement = "SELECT * FROM VALUES (1) UNION ALL SELECT * FROM range(2) UNION ALL SELECT * FROM explode(array(3))"
    assert adhoc_sql_console(spark, empty_dir, statement).count() == 4


# Synthetic examples of unsafe SQL statements.
@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW incidentes",
        "SELECT 1; DROP VIEW incidentes",
        "/* SELECT */ CREATE TABLE copy AS SELECT * FROM incidentes",
        "WITH t AS (SELECT 1) INSERT INTO incidentes SELECT * FROM t",
        "FROM incidentes INSERT INTO temas SELECT numero, 1",
        "EXECUTE IMMEDIATE 'DROP VIEW incidentes'",
        "SET spark.sql.ansi.enabled = false",
        "SELECT TRANSFORM (numero) USING 'true' FROM incidentes",
        "SELECT (SELECT java_method('java.lang.System', 'nanoTime'))",
        "SELECT try_reflect('java.lang.System', 'nanoTime')",
    ],
)
def test_console_rejects_statements_with_potential_side_effects(
    spark, empty_dir, statement
):
    with pytest.raises(StatementRefused):
        adhoc_sql_console(spark, empty_dir, statement)
    assert spark.catalog.tableExists("incidentes")


def test_cli_passes_options_and_saves_result(spark, tables, store, capsys, monkeypatch):
    monkeypatch.setattr("vigia.cli.build_session", lambda: spark)
    input_dir = tables(incidents=[{"aberto": OPENED, "item_configuracao": "IC1"}])
    main(
        [
            "item_day_matrix",
            input_dir,
            "--day",
            "2025-12-02",
            "--days",
            "3",
            "--save",
            store.root,
        ]
    )
    assert "IC1" in capsys.readouterr().out
    assert column(store.read("item_day_matrix"), "incidentes", "data") == [0, 1, 0]


def test_cli_filters_catalog_table(spark, tables, empty_dir, store, monkeypatch):
    monkeypatch.setattr("vigia.cli.build_session", lambda: spark)
    input_dir = tables(
        incidents=[{"aberto": OPENED, "grupo_designado": team} for team in "AAB"]
    )
    spark.read.parquet(f"{input_dir}/incidents.parquet").createOrReplaceTempView(
        "site_incidents"
    )
    options = [
        "--table",
        "incidents",
        "site_incidents",
        "--teams",
        "A",
        "--save",
        store.root,
    ]
    main(["operations_day_cards", empty_dir, *options])
    assert store.read("operations_day_cards").first().abertos == 2


def test_cli_exits_with_rejection_reason(spark, empty_dir, monkeypatch):
    monkeypatch.setattr("vigia.cli.build_session", lambda: spark)
    with pytest.raises(SystemExit, match="Only a single query"):
        main(["adhoc_sql_console", empty_dir, "--statement", "DROP VIEW incidentes"])
