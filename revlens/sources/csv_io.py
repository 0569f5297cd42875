"""CSV exchange of review tables that round-trips every value.

Writing uses standard CSV quoting (doubled quotes, quoted line breaks), keeps
leading and trailing white space, writes null as an empty unquoted field and
the empty string as a quoted empty field. Reading applies a declared schema,
reads multi-line records, and treats only an empty unquoted field as null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.session import path_exists


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header-led CSV files under ``path``."""
    (df.write.mode(mode)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("escapeQuotes", True)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header-led CSV files with ``schema``; a missing path is an error.

    Spark turns an empty unquoted field into the null token and matches cells against
    it. A token made for this read alone cannot be the text of a cell.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", uuid.uuid4().hex)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))
