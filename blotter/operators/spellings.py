"""Values that differ only in how they are written."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_form(text: str) -> str:
    """The text without differences of letter case, white space and composed or decomposed characters."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return " ".join(folded.split())


def spelling_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values with other spellings in the same column: (column_name, spelling, n, canonical).

    The canonical spelling has the most rows, ties going to the smallest.  Values are counted first, so only
    distinct ones are compared.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling"))
                                           for c in columns])).alias("v")).select("v.*").where("spelling is not null")

    @F.pandas_udf("string")
    def form(texts: pd.Series) -> pd.Series:
        return texts.map(plain_form)

    counts = values.groupBy("column_name", "spelling").agg(F.count("*").alias("n")).withColumn("form", form("spelling"))
    groups = (counts.groupBy("column_name", "form")
              .agg(F.min(F.struct(-F.col("n"), "spelling")).alias("first"), F.count("*").alias("spellings"))
              .where("spellings > 1").select("column_name", "form", F.col("first.spelling").alias("canonical")))
    return counts.join(groups, ["column_name", "form"]).select("column_name", "spelling", "n", "canonical")
