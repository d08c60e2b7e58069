"""Document ids that stay exact in pandas."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_documents(docs: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``docs.mapInPandas(function, schema)`` with ``doc_id`` handed over, and back, as text.

    Beside a NULL, pandas holds whole numbers as floating point, which changes ids
    above 2^53. The result's ``doc_id`` is a number again.
    """
    given = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    done = given.mapInPandas(function, schema.replace("doc_id long", "doc_id string"))
    if "doc_id" not in done.columns:
        return done
    return done.withColumn("doc_id", F.col("doc_id").cast("long"))


def whole_numbers(ids: pd.Series) -> pd.Series:
    """Ids given as text as nullable whole numbers."""
    return pd.Series([None if i is None else int(i) for i in ids], index=ids.index, dtype="Int64")
