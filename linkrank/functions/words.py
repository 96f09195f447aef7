"""Words of titles and search terms, and the form in which they compare."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD = r"[\p{L}\p{M}\p{N}]+"


def words(text: Column) -> Column:
    """The runs of letters, marks and digits in ``text``, as written."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


@F.pandas_udf(StringType())
def folded(text: pd.Series) -> pd.Series:
    """Text without differences of case or of composed and decomposed accents; null stays null.

    Spark has no function for Unicode normal forms.
    """
    plain = lambda t: unicodedata.normalize("NFD", unicodedata.normalize("NFD", t).casefold())
    return text.map(plain, na_action="ignore")


def folded_words(text: Column) -> Column:
    """The words of ``text`` in their folded form, none for null; folding never joins or splits words."""
    joined = folded(F.array_join(words(F.coalesce(text, F.lit(""))), " "))
    return F.filter(F.split(joined, " "), lambda word: word != "")
