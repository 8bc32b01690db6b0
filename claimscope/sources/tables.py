"""Reading the raw landing tables of a claims folder.

Every job reads its inputs through `read_table`, so a missing table degrades
to a typed empty DataFrame (with a warning) instead of failing the job.
"""
from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw layouts of the landing tables; used for empty stand-ins and for streams.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "damage_claims": _schema(
        ("line_id", _L), ("source_file", _S), ("exported_at", _TS),
        ("data_ocorrencia", _S), ("cliente", _S), ("name1", _S), ("pedido", _S),
        ("motorista", _S), ("motorista_ultima_viagem", _S), ("filial", _S),
        ("categoria", _S), ("id_rota", _S), ("qtd_reclamada", _S), ("empresa", _S),
        ("descricao_ocorrencia", _S), ("description", _S), ("transportadora", _S)),
    "shortage_claims": _schema(
        ("line_id", _L), ("source_file", _S), ("exported_at", _TS),
        ("data_ocorrencia", _S), ("name1", _S), ("cliente", _S), ("nm_pedido", _S),
        ("motorista_ultima_viagem", _S), ("filial", _S), ("categoria", _S),
        ("rota", _S), ("cantidad_itens", _S), ("marca_canal", _S), ("description", _S)),
    "delivery_notes": _schema(
        ("nota", _L), ("export_name", _S), ("emitida_em", _TS), ("pedido", _S),
        ("rota", _S), ("cidade", _S), ("bairro", _S), ("latitude", _S),
        ("longitude", _S), ("volumes", T.IntegerType())),
    "followups": _schema(
        ("row_no", _L), ("sheet", _S), ("motorista", _S), ("pedido", _S),
        ("aberto_em", _TS), ("status", _S), ("responsavel", _S),
        ("valor_ressarcimento", _S), ("observacao", _S)),
    "access_log": _schema(
        ("event_id", _L), ("user_name", _S), ("session_id", _S), ("action", _S),
        ("tab", _S), ("event_ts", _TS), ("received_at", _TS)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landing table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan of `path`; a missing path gives a typed empty table and a warning."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        log.warning("input %s is missing; continuing with an empty table", path)
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table (e.g. 'damage_claims') from a data folder."""
    return scan_or_empty(spark, table_path(data_dir, name), RAW_SCHEMAS[name])
