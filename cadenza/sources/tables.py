"""Typed table reading: declared schemas checked against what the files hold.

Nothing is guessed: a missing column or a type that cannot be widened to the declared one
stops the read with an error naming the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schema import TABLES
from cadenza.sources import fs


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds a type that cannot take the declared one."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _fits(raw: T.DataType, declared: T.DataType) -> bool:
    """Whether values of ``raw`` convert to ``declared`` without loss or reinterpretation."""
    if raw == declared:
        return True
    if type(raw) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(raw)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(raw, T.DecimalType):
            return raw.scale <= declared.scale and raw.precision - raw.scale <= declared.precision - declared.scale
        if type(raw) in _INTEGRAL_WIDTH:
            digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INTEGRAL_WIDTH[type(raw)]]
            return digits <= declared.precision - declared.scale
    return False


def check_schema(name: str, raw: DataFrame, declared: T.StructType) -> None:
    present = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"table {name}: missing columns {missing}")
    bad = [
        f"{f.name} is {present[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if not _fits(present[f.name], f.dataType)
    ]
    if bad:
        raise SchemaMismatch(f"table {name}: " + "; ".join(bad))


def read_typed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a raw table by name, check it against its declared schema and cast to it."""
    declared = TABLES[name]
    raw = spark.read.parquet(path)
    check_schema(name, raw, declared)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a header CSV export of a store table with its declared schema.

    Quoted fields may hold commas, line breaks and doubled quotes.  A UTF-8 byte-order mark and
    CRLF line ends are accepted, an empty field is NULL, quoted or not, and a value that does not
    fit its column fails the read.  Employee dates stay text here; ``type_employee`` types them.
    """
    df = (
        spark.read.schema(TABLES[name])
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )
    return df.select([F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name for f in df.schema])


def csv_store(spark: SparkSession, folder: str, files: dict[str, str] | None = None):
    """A store of the header CSV files in ``folder``, each read with its declared schema.

    A table's file is ``<name>.csv`` unless ``files`` names another, as in
    ``{"shopper": "customer.csv"}``.  A file is opened when its table is first used; a missing one
    fails only then, with an error that names it.
    """
    from cadenza.store import Store

    root = folder.rstrip("/")

    def read(name: str) -> DataFrame:
        path = f"{root}/{(files or {}).get(name, f'{name}.csv')}"
        if not fs.exists(spark, path):
            raise FileNotFoundError(f"table {name}: no file {path}")
        return read_csv_table(spark, name, path)

    return Store(spark, read=read)
