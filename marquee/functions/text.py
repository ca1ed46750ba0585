"""Text keys for matching titles and names regardless of case, spacing and
Unicode form.

Spark has no Unicode normalisation or case folding among its built-in
functions, so this is one of the few Python steps: a vectorised pandas UDF
that Arrow feeds in batches, applied to a single column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """NFC, trim, collapse inner white space to one space, full case folding."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).casefold()


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def text_key(c: str | Column) -> Column:
    """The folded form of a text column (NULL stays NULL)."""
    return _fold(F.col(c) if isinstance(c, str) else c)
