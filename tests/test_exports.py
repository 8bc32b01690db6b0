"""Jobs that start from CSV exports.  All export files here are made up for the tests."""
import datetime as dt
import os
import tempfile

from claimscope.plans import jobs


def _write(folder: str, table: str, name: str, text: str) -> None:
    os.makedirs(os.path.join(folder, table), exist_ok=True)
    with open(os.path.join(folder, table, name), "wb") as f:
        f.write(text.encode("latin-1"))


def _exports() -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "damage_claims", "a.csv",
           'ï»¿Dia;CLIENTE;motorista; Filial ;categoria;id_rota;qtd_reclamada;pedido;empresa;description\r\n'
           '2026-03-04;Loja A;João;Sul;Louça;7.0;2;900;ACME;"caixa\r\naberta; ""molhada"""\r\n'
           '04/03/2026;Loja B;N/A;Sul;Louça;8;1,5;901;ACME;N/A\r\n')
    # The same columns in another order, and the courier under another header.
    _write(folder, "damage_claims", "b 1+2.csv",
           'quando;pedido;qtd_reclamada;filial;MOTORISTA ÚLTIMA VIAGEM;cliente\n'
           ';900;3;Norte;Bia;Loja A\n')
    _write(folder, "shortage_claims", "f.csv",
           'data;name1;motorista ultima viagem;filial;rota;cantidad_itens;nm_pedido;marca_canal\n'
           '2026-01-05;Loja C;Caio;Sul;7;4;902;Revenda\n')
    banner = "Relatorio;;\n;;\n\nrota;;\n;;\n;;\n;;\n"
    _write(folder, "delivery_notes", "notas.csv",
           banner + "Rota;Bairro;Cidade;LATITUDE;LONGITUDE\n7;Centro;Curitiba;-25,5;-49,25\n")
    return folder


def test_import_reads_every_file_by_its_own_header(spark):
    found = jobs.import_exports(spark, _exports()).orderBy("kind", "source_file", "row_no")
    rows = [tuple(r) for r in found.select("kind", "source_file", "row_no", "customer", "courier", "branch", "route", "quantity",
                                           "order_id", "company", "occurred_at", "city").collect()]
    unknown, day = "Não Identificado", dt.datetime(2026, 3, 4)
    assert rows == [
        ("Dano", "a.csv", 1, "Loja A", "João", "Sul", "7", 2.0, "900", "ACME", day, "Curitiba"),
        ("Dano", "a.csv", 2, "Loja B", unknown, "Sul", "8", 0.0, "901", "ACME", day, "Não Identificada"),
        ("Dano", "b 1+2.csv", 1, "Loja A", "Bia", "Norte", unknown, 3.0, "900", unknown, None, "Não Identificada"),
        ("Falta", "f.csv", 1, "Loja C", "Caio", "Sul", "7", 4.0, "902", "NATURA", dt.datetime(2026, 1, 5), "Curitiba")]
    notes = [r.description for r in found.collect()]
    assert notes == ['caixa\naberta; "molhada"', None, None, None]


def test_other_jobs_start_from_landed_exports(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    jobs.import_exports(spark, _exports(), landing)
    first = {r.order_id: r.courier for r in jobs.first_line_per_order(spark, landing).collect()}
    assert first == {"900": "João", "901": "Não Identificado", "902": "Caio"}
    routes = [tuple(r) for r in jobs.build_route_dimension(spark, landing).collect()]
    assert routes == [("7", "Curitiba", "Centro", -25.5, -49.25)]


def test_no_exports_at_all_give_no_lines(spark):
    assert jobs.import_exports(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")).count() == 0


def test_wide_exports_lose_no_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    extra = [f"extra{i}" for i in range(90)]
    _write(folder, "damage_claims", "wide.csv", ";".join(["data", *extra, "filial", "qtd_reclamada", "pedido"]) + "\n"
           + ";".join(["2026-03-04", *["x"] * 90, "Sul", "7", "900"]) + "\n")
    found = [(r.branch, r.quantity, r.order_id) for r in jobs.import_exports(spark, folder).collect()]
    assert found == [("Sul", 7.0, "900")]


def test_lines_stay_where_they_are_when_they_get_their_file(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.import_exports(spark, _exports()).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [kind" in plan and "SortMergeJoin [kind" not in plan
