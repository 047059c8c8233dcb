"""Edge-case input tables with nulls, ties, duplicates, inconsistent spellings and boundary values.

All tickets, addresses and malformed records here are synthetic test data.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import at, ticket_id
from vigia.domain import PRIORITIES, STATUSES
from vigia.sources.tables import INCIDENT_FIELDS

NUM_INCIDENTS = 1200

EDGE_CASE_PRIORITIES = [
    None,
    "",
    " P3 ",
    "MÉDIA",
    "média",
    "muito baixa",
    "x muito baixa",
    "5 ou 2",
    " já ",
]
EDGE_CASE_CONFIG_ITEMS = [" IC1 ", "ic1", "\tIC1", None, "", " nan", "Sem IC", "-"]

COLUMN_VALUES = {
    "prioridade": [*PRIORITIES * 6, *EDGE_CASE_PRIORITIES],
    "produto": [None, None, "", "mail", "Mail", "mail ", "X_MONITORING", "ｘ", "🔥"],
    "categoria": [None, None, "", "OUTROS", *(f"cat{index}" for index in range(40))],
    "subcategoria": [None, "acesso", "lentidão"],
    "grupo_designado": [
        *["Team01"] * 9,
        None,
        "",
        "team01",
        "Sem grupo",
        *(f"Team{index}" for index in range(10, 22)),
    ],
    "item_configuracao": [
        *["IC1"] * 9,
        *EDGE_CASE_CONFIG_ITEMS,
        *(f"IC{n}" for n in range(12)),
    ],
    "duracao": [
        None,
        0,
        -5,
        1,
        60,
        899,
        900,
        3600,
        14400,
        14401,
        43200,
        86400,
        259200,
        345601,
        10**9,
    ],
    "codigo_fechamento": [
        None,
        "Outro",
        " outro ",
        "OUTRO",
        "outro\n",
        "",
        "Corrigido",
    ],
    "descricao_resumida": [
        *["Problem: Check APPLICATION monitoring probe"] * 5,
        None,
        "",
        "  ",
        "Filesystem nearly full on IC00042",
        "FILESYSTEM NEARLY FULL ",
        "filesystem full full again srv-12_b",
        "Node stopped answering echo",
        "Node unreachable, see https://status.example/a?b=1 or write to noc@example.org",
        'Cliente diz: "não\nfunciona"; conexão instável\r\n',
        "Conexão instável com a base 🔥 ﬁla Ｘ２ 12345",
        "\\N",
        "singular",
    ],
    "solucao": [None, None, "Contorno", "Definitiva"],
    "aberto_por": [*["Monitoramento"] * 4, "Manual", "Manual", "monitoramento", None],
    "status": [*STATUSES * 3, "Encerrado", "encerrado", None],
    "entrou_kpi": ["SIM", "SIM", "SIM", "NAO", "NAO", "sim", None],
    "kpi_violado": [None, None, None, "SIM", "NAO", "NAO", "NAO_APLICAVEL", "1"],
}

# (start at midnight, number of days) pairs covering month ends, a year boundary and both DST transitions.
DATE_RANGES = [
    *[(at("2025-11-08"), 34)] * 5,
    *[(at("2025-12-08"), 3)] * 2,
    *[(at("2025-05-28"), 220)] * 4,
    (at("2025-09-01"), 20),
    (at("2024-12-30"), 4),
    (at("2025-03-09"), 1),
    (at("2025-11-02"), 1),
]
HOURS_OPEN = [None, None, -1, 0, 0.5, 0.5, 1, 3, 4, 8, 12, 24, 48, 96, 720, 720.5]
SCORES = [
    None,
    math.nan,
    math.inf,
    -0.1,
    0.0,
    0.1,
    0.2,
    0.25,
    0.3,
    0.4,
    0.5,
    0.6,
    0.7,
    0.75,
    0.9,
    0.9125,
    1.0,
    12.5,
]
SCORE_TEXTS = [None, "12,5 %", "0,125", "1.250,05%", "-3", ",5", "n/d"]
PREDICTED_SECONDS = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    899.5,
    900.0,
    3600.0,
    14400.0,
    3e5,
]


def _random_incident(rng: Random, number: int) -> dict:
    start, days = rng.choice(DATE_RANGES)
    opened_at = start + timedelta(
        minutes=30 * rng.randrange(48 * days), microseconds=rng.choice([0] * 9 + [1])
    )
    hours_open = rng.sample(HOURS_OPEN, 2)
    resolved_at, closed_at = (
        None if hours is None else opened_at + timedelta(hours=hours)
        for hours in hours_open
    )
    nearby_id = ticket_id(number + rng.randint(-2, 1))
    parent_ids = [
        None,
        None,
        None,
        nearby_id,
        nearby_id,
        f" {nearby_id} ",
        ticket_id(7),
        "INC?",
        "NÃO informado",
        "",
    ]
    return {
        **{name: rng.choice(values) for name, values in COLUMN_VALUES.items()},
        "numero": ticket_id(number),
        "aberto": opened_at if rng.random() > 0.03 else None,
        "resolvido": resolved_at,
        "encerrado": closed_at,
        "incidente_pai": rng.choice(parent_ids),
    }


def _random_csv_record(rng: Random) -> str | None:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        should_quote = rng.random() < 0.1 or any(char in text for char in '";\r\n')
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    bad_fields = [
        {"aberto": "2025-02-30 10:00:00"},
        {"encerrado": "2025-6-1 1:00:00"},
        {"duracao": "+5"},
        {"numero": None},
    ]
    incident = _random_incident(rng, rng.randrange(500)) | rng.choice(
        [*[{}] * 12, *bad_fields, {"duracao": 2**63}]
    )
    record = ";".join(format_field(incident[name]) for name in INCIDENT_FIELDS)
    return rng.choice(
        [
            *[record] * 20,
            None,
            "",
            record + ";",
            record[:70],
            '"' + record,
            record + 'x"y',
        ]
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    numbered_rows = [{"seq": seq, **row} for seq, row in enumerate(rows, start=1)]
    all_rows = numbered_rows + rng.choices(numbered_rows, k=len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _random_log_rows(rng: Random, **column_values: list) -> list[dict]:
    def make_row() -> dict:
        incident_id = ticket_id(rng.randrange(NUM_INCIDENTS + 30))
        raw_id = rng.choice([*[incident_id] * 20, f" {incident_id}  ", None, ""])
        base_row = {"numero": raw_id, "dt_carga": datetime(2026, 1, rng.randint(1, 30))}
        return base_row | {
            name: rng.choice(options) for name, options in column_values.items()
        }

    return _with_duplicates(rng, [make_row() for _ in range(2 * NUM_INCIDENTS)])


def _random_change(rng: Random) -> dict:
    updated_at = at("2025-12-31") + timedelta(hours=6 * rng.randrange(12))
    recent_number = rng.randrange(NUM_INCIDENTS - 150, NUM_INCIDENTS + 50)
    number = rng.choice([recent_number, 10**7 * rng.randrange(3) + rng.randrange(30)])
    opened_at = at("2026-01-02") + timedelta(minutes=15 * rng.randrange(90))
    newly_opened = {"aberto": opened_at, "resolvido": None, "encerrado": None}
    extraction_lag = timedelta(
        seconds=rng.choice([-0.5, 0, 3600, 3600.5, 3601, 400_000])
    )
    timestamps = {
        "atualizado_em": updated_at,
        "extraido_em": updated_at + extraction_lag,
    }
    return _random_incident(rng, number) | rng.choice([{}, newly_opened]) | timestamps


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    regimes = ["Ruído automático", "RUIDO", "Rotina", " Rotina ", "Urgência", None]
    return {
        "incidents": [_random_incident(rng, number) for number in range(NUM_INCIDENTS)],
        "incident_csv": [
            {
                "arquivo": f"{index // 200}.csv",
                "linha": index % 200 + 1,
                "texto": _random_csv_record(rng),
            }
            for index in range(600)
        ],
        "incident_feed": _with_duplicates(
            rng, [_random_change(rng) for _ in range(600)]
        ),
        "risk_log": _random_log_rows(
            rng, probabilidade=SCORES, probabilidade_texto=SCORE_TEXTS
        ),
        "duration_log": _random_log_rows(rng, duracao_prevista=PREDICTED_SECONDS),
        "theme_labels": _random_log_rows(
            rng, tema=[0, 0, 0, 0, 1, 1, 2, 3, 10, -1, None]
        ),
        "regime_labels": _random_log_rows(rng, regime=regimes),
        "forecast_log": _random_log_rows(
            rng,
            data_alvo=[
                None,
                *(date(2025, 10, 20) + timedelta(days=offset) for offset in range(85)),
            ],
            horizonte=["D+1", "D+1", "D+7", None],
            turno=[
                *[None] * 7,
                "MADRUGADA ",
                "manhã",
                "tarde ou noite",
                "Noturno",
                "Plantão",
                "",
            ],
            regime=[*regimes, None, None],
            previsto=[None, 0, 1, 2, 5, 9, 10, 11, 20, 60, -3],
        ),
        "theme_names": [
            {"tema": theme, "nome": f"Nome {theme}", "saturacao": theme == 1}
            for theme in (0, 1, 2, 7)
        ],
    }
