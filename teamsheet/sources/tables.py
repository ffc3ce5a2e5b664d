"""Readers for the club feed tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamsheet.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one feed table stored as Parquet under ``base_dir``.

    With ``verify`` the file footer's schema is compared with the declared one
    (names and types, in any order); a missing, extra or retyped column raises
    ``SchemaMismatch``. Only footers are read for the check.
    """
    schema = TABLES[name]
    path = table_path(base_dir, name)
    if verify:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        wanted = {f.name: f.dataType for f in schema.fields}
        if found != wanted:
            raise SchemaMismatch(f"{name}: expected {sorted(wanted.items())}, found {sorted(found.items())}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to the feed tables of one folder: ``Tables(spark, d).roster``."""

    def __init__(self, spark: SparkSession, base_dir: str, verify: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.verify)
        return self._cache[name]
