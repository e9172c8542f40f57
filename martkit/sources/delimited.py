"""Loading delimited text files.

Headed CSV files are bound to a table's columns by position, not by header
text, so a file whose header is misspelled or renamed still loads into the
right columns; values are then cast to the declared types.

Files that nobody has declared describe themselves: names come from the header, and
types from all values of a column, by rules that do not depend on Spark's own guesses.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_by_position(spark: SparkSession, path: str, ddl: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV with quoted fields and bind it to ``ddl`` by position.

    Set ``multi_line`` if fields hold line breaks; each file is then read by one
    task, whereas large files are otherwise split among tasks.
    """
    schema = StructType.fromDDL(ddl)
    raw = (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
           .option("mode", "FAILFAST").csv(path))
    if len(raw.columns) != len(schema.fields):
        raise ValueError(f"{path}: {len(raw.columns)} columns, expected {len(schema.fields)}")
    bound = raw.toDF(*[f.name for f in schema.fields])
    return bound.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_declared_text(spark: SparkSession, path: str, ddl: str, sep: str = "\t", quote: str | None = "") -> DataFrame:
    """Read a headed delimited file under a declared schema, failing on malformed rows.

    With ``quote=''`` quoting is off, so a double quote is ordinary data.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("mode", "FAILFAST")
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.schema(ddl).csv(path)


def clean_names(columns: list[str]) -> list[str]:
    """Column names with every character outside ``[A-Za-z0-9_]`` replaced by ``_``."""
    return [re.sub(r"[^A-Za-z0-9_]", "_", c) for c in columns]


def read_inferred_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a headed delimited file without quoted line breaks, with clean names and the types that Spark guesses."""
    df = spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)
    return df.toDF(*clean_names(df.columns))


#: Texts that count as whole numbers and as numbers.
WHOLE = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def unique_names(columns: list[str]) -> list[str]:
    """Clean names, told apart by a number where two differ in nothing else than case."""
    found: list[str] = []
    for name in clean_names(columns):
        taken, new, n = {f.lower() for f in found}, name, 2
        while new.lower() in taken:
            new, n = f"{name}_{n}", n + 1
        found.append(new)
    return found


def read_texts(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every field of headed CSV files as text, unchanged; an empty field is NULL.

    Quoted fields may hold separators, line breaks and doubled quotes.  Each file is read by
    one task, because only a reader that starts at its beginning knows which quotes are open.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("escape", '"')
           .option("lineSep", "\n").option("mode", "FAILFAST").csv(path))
    raw = raw.toDF(*unique_names(raw.columns))
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def infer_types(texts: DataFrame) -> dict[str, str]:
    """Type of each column from all its values, in one aggregate.

    Only whole numbers make a BIGINT, only numbers a DOUBLE (also whole ones beyond 64
    bits); anything else is a STRING, dates and columns without a value included.
    """
    checks = []
    for i, c in enumerate(texts.columns):
        value = F.col(c)
        whole = F.when(value.isNotNull(), value.rlike(WHOLE) & value.try_cast("bigint").isNotNull())
        checks += [F.bool_and(whole).alias(f"w{i}"), F.bool_and(value.rlike(NUMBER)).alias(f"n{i}")]
    found = texts.agg(*checks).first()
    return {c: "bigint" if found[f"w{i}"] else "double" if found[f"n{i}"] else "string" for i, c in enumerate(texts.columns)}


def read_self_described(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed CSV files as a table, with names and types taken from the files."""
    texts = read_texts(spark, path, sep)
    return texts.select(*[F.col(c).cast(kind).alias(c) for c, kind in infer_types(texts).items()])
