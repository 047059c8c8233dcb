"""Boundary tests for report thresholds, using small datasets with hand-calculated expected results."""

from datetime import date, timedelta

from pytest import approx

from tests.support import at, column, ticket_id
from vigia.reports.briefing import operation_briefing
from vigia.reports.handover import shift_report
from vigia.reports.problems import problem_backlog
from vigia.reports.risk import risk_gain_curve
from vigia.reports.service_levels import (
    error_budget_burn,
    health_index,
    mttr_by_priority,
)

TODAY = at("2025-12-09 10:00")


def opened(count, days_ago=0, late=0, **overrides):
    """Build ``count`` KPI-eligible incidents, of which the first ``late`` breached their deadline."""
    base_fields = {
        "aberto": TODAY - timedelta(days=days_ago),
        "entrou_kpi": "SIM",
        **overrides,
    }
    return [
        base_fields | {"kpi_violado": "SIM" if index < late else "NAO"}
        for index in range(count)
    ]


def forecast(predicted, days_ago=0, **overrides):
    return {
        "data_alvo": TODAY.date() - timedelta(days=days_ago),
        "horizonte": "D+1",
        "previsto": predicted,
        **overrides,
    }


def test_mttr_by_priority(spark, tables):
    def make_resolved(priority, hours, days_ago=0):
        resolved_at = TODAY - timedelta(days=days_ago)
        return {
            "prioridade": priority,
            "status": "Encerrado",
            "aberto": resolved_at - timedelta(hours=hours),
            "resolvido": resolved_at,
        }

    incidents = [
        make_resolved("2", 48),
        make_resolved("2", 0),
        make_resolved("2", 721),
        make_resolved("2", 720, 6),
        make_resolved("2", 1, 7),
    ]
    today_df = mttr_by_priority(
        spark, tables(incidents=[*incidents, make_resolved("odd", 50)])
    ).filter("data = '2025-12-09'")
    assert sorted(today_df.drop("data").collect()) == [
        (1, "P2", 1, 48, 48, 48, False, 1),
        (1, "Todas", 2, 49, 49, approx(49.8), True, 1),
        (7, "P2", 2, 384, 384, approx(652.8), True, 1),
        (7, "Todas", 3, approx(818 / 3), 50, approx(586), True, 1),
    ]


def test_health_index(spark, tables):
    today_incidents = opened(
        4, late=1, status="Encerrado", resolvido=TODAY + timedelta(hours=96)
    )
    past_incidents = opened(
        1,
        days_ago=1,
        entrou_kpi="NAO",
        status="Encerrado",
        resolvido=TODAY + timedelta(hours=24),
    )
    input_dir = tables(
        incidents=today_incidents + past_incidents,
        risk_log=[{"probabilidade": 0.5}],
        forecast_log=[forecast(3)],
    )
    assert sorted(health_index(spark, input_dir).collect()) == [
        ("dia", 75, 50, 75, 75, 50, 65),
        ("historico", 0, 100, 75, 100, 55, 66),
    ]


def test_backlog_rules_fire_only_above_their_thresholds(spark, tables):
    def make_theme_incidents(excess):
        """Build ten incidents: 10% breached, 20% critical, 30% with a parent, 60% repeats, plus ``excess`` of each."""
        return [
            incident
            | {
                "prioridade": "2 - Alta" if index < 2 + excess else "4 - Baixa",
                "incidente_pai": "parent" if index < 3 + excess else None,
                "item_configuracao": f"IC{min(index, 3 - excess)}",
            }
            for index, incident in enumerate(opened(10, late=1 + excess))
        ]

    steady_growth = opened(1) + opened(2, days_ago=7)
    labels = [{"tema": theme_id} for theme_id in [0] * 10 + [1] * 10 + [2] * 3]
    names = [{"tema": 2, "nome": "Disco", "saturacao": True}]
    input_dir = tables(
        incidents=make_theme_incidents(0) + make_theme_incidents(1) + steady_growth,
        theme_labels=labels,
        theme_names=names,
    )
    assert sorted(problem_backlog(spark, input_dir).collect()) == [
        (0, 10, 10, 60, 30, False, 20, None, 0, "Baixa", []),
        (
            1,
            10,
            20,
            70,
            40,
            False,
            30,
            None,
            10,
            "Alta",
            ["ola", "causa_raiz", "agrupar", "escalonar"],
        ),
        (2, 3, None, None, 0, True, 0, 50, 2, "Baixa", ["capacidade"]),
    ]


def test_shift_report_classifies_volume_against_forecast(spark, tables):
    actual_and_predicted = [(1, 6), (1, 7), (66, 60), (67, 60), (2, 0)]
    incidents = [
        row
        for days_ago, (count, _) in enumerate(actual_and_predicted)
        for row in opened(count, days_ago=days_ago)
    ]
    forecasts = [
        forecast(predicted, days_ago, turno="manha")
        for days_ago, (_, predicted) in enumerate(actual_and_predicted)
    ]
    scores = [{"probabilidade": 0.75}, {"probabilidade": 0.76}]
    shifts_df = shift_report(
        spark, tables(incidents=incidents, forecast_log=forecasts, risk_log=scores)
    )
    assert shifts_df.orderBy("data").select(
        "veredito", "media_historica", "risco_alto", "passam"
    ).collect() == [
        ("sem previsão", None, 0, 2),
        ("acima", 2, 0, 67),
        ("dentro", 34.5, 0, 66),
        ("abaixo", 45, 1, 1),
        ("dentro", 34, 0, 1),
    ]


def test_error_budget_burn(spark, tables):
    input_dir = tables(
        incidents=opened(10, days_ago=30, late=1)
        + opened(21, days_ago=1, late=1)
        + opened(20, late=1)
    )
    daily_rows = error_budget_burn(spark, input_dir).orderBy("data").collect()
    assert len(daily_rows) == 31 and [
        daily_rows[index] for index in (0, 22, 29, 30)
    ] == [
        (date(2025, 11, 9), 10, 1, 2, "vermelho", 200, 1),
        (date(2025, 12, 1), 0, 0, 0, "verde", None, 1),
        (date(2025, 12, 8), 21, 1, approx(20 / 21), "verde", approx(2000 / 21), 1),
        (date(2025, 12, 9), 20, 1, 1, "amarelo", approx(4000 / 41), 0),
    ]


def test_gain_curve_flags_point_at_exactly_80_percent(spark, tables):
    incidents = opened(400, late=4) + opened(1, late=1)
    curve_df = risk_gain_curve(
        spark,
        tables(incidents=incidents, risk_log=[{"probabilidade": 0.5}] * len(incidents)),
    )
    assert column(curve_df, "posicao", "posicao") == sorted([4, *range(1, 402, 2)])
    assert curve_df.filter("alcanca_80").collect() == [
        (4, ticket_id(4), 4, approx(400 / 401), 80, True)
    ]


def test_operation_briefing(spark, tables):
    incidents = opened(2, days_ago=2, late=1, grupo_designado="B") + opened(
        4, days_ago=1, grupo_designado="A"
    )
    forecasts = [
        forecast(9, days_ago=2),
        forecast(9, days_ago=1),
        forecast(6),
        forecast(5, 1, horizonte="D+7"),
    ]
    row = operation_briefing(
        spark, tables(incidents=[*incidents, {}], forecast_log=forecasts)
    ).first()
    assert row[:7] == (7, 2, 3, 6, 1, approx(100 / 6), ["A", "B"])
    assert row[8:] == (date(2025, 12, 9), 6, 100, date(2025, 12, 8), 5, None)
