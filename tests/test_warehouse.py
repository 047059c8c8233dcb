from datetime import date

import pytest

from tests.support import (
    LOADED_AT,
    assert_same_rows,
    at,
    column,
    collect_rows,
    parquet_row_counts,
    ticket_id,
)
from vigia.sources.store import Store
from vigia.sources.tables import INCIDENT_FIELDS, read_catalog_table, read_incidents
from vigia.warehouse import incremental
from vigia.warehouse.bronze import bronze_csv_load
from vigia.warehouse.catalog_intake import conform_incidents, load_catalog_table
from vigia.warehouse.controls import LoadError
from vigia.warehouse.export_files import load_export_folder
from vigia.warehouse.publishing import (
    DISPLAY_NAMES,
    sanitise_column_names,
    publish_prediction_tables,
    publish_silver_table,
    read_published_incidents,
    with_display_names,
)
from vigia.warehouse.quality import QualityError, enforce_quality
from vigia.warehouse.silver import (
    derived_columns_two_sinks,
    read_silver,
    silver_incidents,
    inputs_from_silver,
    to_silver,
)

VALID_INCIDENT = {
    "prioridade": "2 - Alta",
    "grupo_designado": "Team01",
    "aberto": at("2025-12-01 10:00"),
    "encerrado": at("2025-12-01 14:00"),
    "duracao": 14400,
    "descricao_resumida": "Fila cheia",
    "aberto_por": "Manual",
    "status": "Encerrado",
    "entrou_kpi": "SIM",
}
LATER = at("2026-01-02")


def test_rejected_records_include_line_number_and_reason(spark, tables, store):
    # Synthetic malformed records.
    records = [
        ";" * 18,
        None,
        "",
        'a"b' + ";" * 18,
        ";" * 19,
        '"' + 'x""' * 50_000 + '"' + ";" * 18,
    ]
    input_dir = tables(
        incident_csv=[{"texto": record} for record in records]
        + [{"linha": 1, "texto": None}]
    )
    for _ in range(2):
        assert column(
            bronze_csv_load(spark, input_dir, store.root), "numero", "seq"
        ) == [None, 'x"' * 50_000]
    assert dict(store.read("rejeitados").select("linha", "motivo").collect()) == {
        3: "registro nulo",
        4: "número de campos incorreto",
        5: "aspas incorretas",
        6: "número de campos incorreto",
    }


def test_catalog_table_is_cast_to_declared_schema(spark, awkward_dir):
    incidents_df = read_incidents(spark, awkward_dir)
    string_columns = [
        incidents_df[name].cast("string").alias(name.upper())
        for name in reversed(incidents_df.columns)
    ]
    incidents_df.select(string_columns).createOrReplaceTempView("foreign_incidents")
    assert_same_rows(
        collect_rows(read_catalog_table(spark, "foreign_incidents", "incidents")),
        collect_rows(incidents_df),
    )


def test_export_columns_are_read_by_position(spark, tmp_path, store):
    # Synthetic record with an invalid date.
    record = 'INC1;;;;;;;2025-12-01 10:00:00;2025-02-30 10:00:00;;12;;"duas\nlinhas; ""citadas""";;;;;;SIM'
    (tmp_path / "export.csv").write_text(
        ";".join(DISPLAY_NAMES[:19]) + f"\n{record}\n", encoding="utf-8-sig"
    )
    load_export_folder(spark, str(tmp_path), store.root)
    (row,) = store.read("bronze").collect()
    assert (row.aberto, row.resolvido, row.duracao) == (
        at("2025-12-01 10:00"),
        None,
        12,
    )
    assert (row.descricao_resumida, row.kpi_violado) == (
        'duas\nlinhas; "citadas"',
        "SIM",
    )


def test_load_reconciles_every_export_file_and_quarantines_bad_records(
    spark, tmp_path, store
):
    # Synthetic edge-case and malformed records.
    titles = [
        '"a\n\nb"',
        '"\n"',
        '"x\r\n""\n;""y"',
        'stray " quote',
        "plain",
        '"closed"early',
    ]
    records = [
        f"INC{number};;;;;;;;;;;;{title};;;;;;" for number, title in enumerate(titles)
    ]
    contents = {
        "a b+c.csv": "\n".join(["head", *records, "", "too;short", '"cut\noff']),
        "empty.csv": "head\n",
    }
    contents["windows.csv"] = "\r\n".join(["head", records[4], "", records[4], ""])
    (tmp_path / "files").mkdir()
    for name, content in contents.items():
        (tmp_path / "files" / name).write_bytes(content.encode("utf-8-sig"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    try:
        for _ in range(2):
            file_stats = sorted(
                load_export_folder(spark, str(tmp_path / "files"), store.root).collect()
            )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert file_stats == [
        ("a b+c.csv", 4, 4, 4, 4, None, 18),
        ("empty.csv", 0, 0, 0, 0, None, 0),
        ("windows.csv", 2, 0, 1, 2, None, 10),
    ]
    assert column(store.read("rejeitados"), "texto", "linha") == [
        records[3],
        records[5],
        "too;short",
        '"cut\noff',
    ]


def test_catalog_table_is_loaded_into_silver(spark, awkward_dir, store):
    source_df = read_incidents(spark, awkward_dir).filter(
        "nvl(kpi_violado, 'SIM') IN ('SIM', 'NAO')"
    )
    renamed_df = source_df.select(*INCIDENT_FIELDS).toDF(
        *(name.upper() for name in DISPLAY_NAMES[:19])
    )
    renamed_df.select(renamed_df.columns[::-1]).createOrReplaceTempView(
        "foreign_incidents"
    )
    for _ in range(2):
        load_catalog_table(spark, "foreign_incidents", "clean_incidents", store.root)
    assert_same_rows(
        collect_rows(spark.table("clean_incidents").drop("veredito_origem")),
        collect_rows(to_silver(source_df)),
    )
    with pytest.raises(ValueError, match="Status"):
        conform_incidents(renamed_df.drop("status"))


@pytest.mark.parametrize(
    "verdicts",
    [[" sim", "NÃO"], ["TRUE", ""], ["1", "0"], [1, 2], [1.0, 0.0], [True, False]],
)
def test_breach_flags_of_any_type_are_normalised(spark, verdicts):
    source_df = spark.createDataFrame(
        zip("abc", [*verdicts, None]), ["numero", "KPI.violado"]
    )
    source_df = source_df.selectExpr(
        "*", *(f"NULL AS {name}" for name in list(INCIDENT_FIELDS)[1:-1])
    )
    assert column(conform_incidents(source_df), "kpi_violado") == ["SIM", "NAO", None]


def test_silver_round_trips_as_raw_incident_input(spark, awkward_dir):
    silver_df = read_silver(spark, awkward_dir)
    restored_df = to_silver(inputs_from_silver(silver_df)["incidents"])
    assert_same_rows(collect_rows(restored_df), collect_rows(silver_df))


@pytest.mark.parametrize(
    ("changes", "verdict"),
    [
        ({}, "NAO"),
        ({"duracao": 14401}, "SIM"),
        ({"duracao": 14401, "entrou_kpi": None}, "SIM"),
        ({"duracao": 14401, "kpi_violado": "NAO"}, "NAO"),
        ({"duracao": 14401, "prioridade": "P2"}, "NAO"),
        ({"duracao": None}, "NAO"),
        ({"entrou_kpi": "NAO", "kpi_violado": "SIM"}, "NAO_APLICAVEL"),
    ],
)
def test_derives_deadline_breach_status(spark, tables, changes, verdict):
    assert (
        read_silver(spark, tables(incidents=[VALID_INCIDENT | changes]))
        .first()
        .kpi_violado_texto
        == verdict
    )


def test_silver_is_overwritten_and_has_audit_columns(spark, tables, store):
    for _ in range(2):
        silver_incidents(spark, tables(incidents=[VALID_INCIDENT] * 3), store.root)
    assert (
        store.read("silver").dropna(subset=["dt_carga", "usuario_carga"]).count() == 3
    )


def test_quality_check_reports_every_failed_rule(spark, tables):
    enforce_quality(read_silver(spark, tables(incidents=[VALID_INCIDENT])))
    invalid_batch = [
        VALID_INCIDENT,
        VALID_INCIDENT | {"numero": ticket_id(1), "status": "Novo"},
        VALID_INCIDENT | {"duracao": None, "aberto": LATER},
    ]
    with pytest.raises(QualityError) as exc_info:
        enforce_quality(read_silver(spark, tables(incidents=invalid_batch)))
    assert exc_info.value.broken == {
        "datas": 1,
        "dominio:status": 1,
        "duplicados": 1,
        "nulo:duracao": 1,
    }


def test_sanitised_column_names_are_ascii_and_unique():
    names = [
        "KPI Violado?",
        "kpi_violado",
        " KPI  violado",
        "Violação %",
        "24h",
        "接続",
    ]
    assert sanitise_column_names(names) == [
        "kpi_violado",
        "kpi_violado_2",
        "kpi_violado_3",
        "violacao_pct",
        "c_24h",
        "coluna",
    ]


def test_published_silver_reads_back_with_display_names(spark, awkward_dir, store):
    publish_silver_table(spark, awkward_dir, store.root)
    expected_df = read_silver(spark, awkward_dir).toDF(*DISPLAY_NAMES)
    assert_same_rows(
        collect_rows(read_published_incidents(store)), collect_rows(expected_df)
    )


@pytest.mark.parametrize(
    "flags",
    [[1, 0, None], [1.0, 0.0, None], [True, False, None], ["TRUE", "0", " false"]],
)
def test_with_display_names_conforms_external_table_and_adds_missing_columns(
    spark, flags
):
    external_df = spark.createDataFrame(
        zip("abc", "xyz", flags), ["NÚMERO", "grupo.designado", "KPI-violado"]
    )
    conformed_df = with_display_names(external_df)
    assert column(conformed_df, "KPI Violado?", "Número") == ["SIM", "NAO", "NAO"]
    assert column(conformed_df, "Grupo designado", "Número") == list("xyz")
    assert column(conformed_df, "Aberto", "Número") == [None] * 3


def test_prediction_export_matches_published_table(spark, awkward_dir, store):
    publish_prediction_tables(spark, awkward_dir, store.root)
    assert_same_rows(
        collect_rows(store.read_export("risk_log_csv")),
        collect_rows(store.read("risk_log")),
    )


def test_feed_upsert_is_idempotent(spark, tables, store):
    feed = [
        {"atualizado_em": LATER},
        {"atualizado_em": LOADED_AT},
        {"numero": "other", "atualizado_em": LOADED_AT},
    ]
    input_dir = tables(
        incidents=[
            VALID_INCIDENT,
            VALID_INCIDENT,
            VALID_INCIDENT | {"numero": ticket_id(10**9)},
        ],
        incident_feed=feed,
    )
    first_run_df = incremental.incident_feed_upsert(spark, input_dir, store.root)
    row_counts = parquet_row_counts(store.root)
    second_run_df = incremental.incident_feed_upsert(spark, input_dir, store.root)
    assert column(first_run_df, "acao") == [
        "atualizado",
        "mantido",
        "mantido",
        "inserido",
    ]
    assert column(first_run_df, "status") == [None, "Encerrado", "Encerrado", None]
    assert set(column(second_run_df, "acao")) == {"mantido"}
    assert_same_rows(
        collect_rows(second_run_df.drop("acao")),
        collect_rows(first_run_df.drop("acao")),
    )
    assert (
        parquet_row_counts(store.root) == row_counts
        and sum(row_counts.values()) == 3 + 2
    )


def test_refresh_interrupted_after_merge_rewrites_affected_days_on_retry(
    spark, tables, store, monkeypatch
):
    moved = VALID_INCIDENT | {"aberto": at("2025-12-03"), "atualizado_em": LATER}
    input_dir = tables(
        incidents=[VALID_INCIDENT, VALID_INCIDENT | {"aberto": at("2025-12-02")}],
        incident_feed=[moved],
    )
    original_save = Store.save

    def fail_before_gold_write(self, name, df, **kwargs):
        if name.startswith("kpi_por_equipe_atual_alteracoes"):
            raise InterruptedError
        original_save(self, name, df, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "save", fail_before_gold_write)
        incremental.gold_incremental_refresh(spark, input_dir, store.root)
    for _ in range(2):
        gold_df = incremental.gold_incremental_refresh(spark, input_dir, store.root)
        assert column(gold_df, "data_referencia", "data_referencia") == [
            date(2025, 12, 2),
            date(2025, 12, 3),
        ]
    rewritten_df = spark.read.parquet(
        store.path("gold_incremental/kpi_por_equipe_atual_alteracoes")
    )
    assert column(rewritten_df, "total_incidentes", "data_referencia") == [None, 1]
    assert column(rewritten_df, "data_referencia", "data_referencia") == [
        date(2025, 12, 1),
        date(2025, 12, 3),
    ]


def test_two_sinks_read_incidents_and_export_only_once(
    spark, tables, store, monkeypatch
):
    original_export, input_files = Store.export, []

    def spy_export(self, name, df):
        input_files.extend(df.inputFiles())
        original_export(self, name, df)

    monkeypatch.setattr(Store, "export", spy_export)
    result_df = derived_columns_two_sinks(
        spark, tables(incidents=[VALID_INCIDENT] * 3), store.root
    )
    assert sorted(input_files) == sorted(
        store.read("incidentes_derivados").inputFiles()
    )
    assert result_df.count() == 3 and not any(
        file.endswith(".csv") for file in result_df.inputFiles()
    )


# Synthetic titles.
@pytest.mark.parametrize(
    "titles", [[], [None, "", ' "a";b,\r\nç 🔥 ']], ids=["empty", "odd"]
)
def test_two_sinks_preserve_null_duplicate_and_edge_case_rows(
    spark, tables, store, titles
):
    incidents = [
        {"numero": number, "descricao_resumida": title}
        for title in titles
        for number in (None, "a", "a")
    ]
    result_df = derived_columns_two_sinks(
        spark, tables(incidents=incidents), store.root
    )
    table_df = store.read("incidentes_derivados")
    assert_same_rows(
        collect_rows(result_df.select("numero", "descricao_resumida")), incidents
    )
    assert_same_rows(
        collect_rows(result_df), collect_rows(table_df.select(result_df.columns))
    )
    assert_same_rows(
        collect_rows(store.read_export("incidentes_derivados_csv")),
        collect_rows(table_df),
    )


def test_load_fails_on_export_row_count_mismatch(spark, tables, monkeypatch):
    original_export = Store.export

    def export_with_missing_row(self, name, df):
        original_export(self, name, df.filter(df.numero != ticket_id(2)))

    monkeypatch.setattr(Store, "export", export_with_missing_row)
    with pytest.raises(LoadError, match="2 rows instead of 3"):
        derived_columns_two_sinks(spark, tables(incidents=[VALID_INCIDENT] * 3))
