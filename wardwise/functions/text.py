"""String cleaning expressions for staged feeds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Unicode White_Space at either end of a value (Java regex binary property).
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _nfc_udf():
    # Built per call so the function travels to Python workers by value.
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return pandas_udf(normalize, "string")


def nfc(value: Column) -> Column:
    """Unicode NFC normalization, Arrow-batched; Spark has no built-in for it."""
    return _nfc_udf()(value)


def strip_white_space(value: Column) -> Column:
    """Remove leading and trailing Unicode White_Space characters."""
    return F.regexp_replace(value, _EDGE_WHITE_SPACE, "")


def blank_to_null(value: Column) -> Column:
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def clean_text(value: Column | str, normalize: bool = True) -> Column:
    """NFC, then trim Unicode white space; an emptied value becomes NULL."""
    v = F.col(value) if isinstance(value, str) else value
    if normalize:
        v = nfc(v)
    return blank_to_null(strip_white_space(v))


def title_case(value: Column) -> Column:
    """Each word with an upper-case first letter and the rest in lower case; words end at white space, which stays."""
    words = F.split(F.lower(value), r"(?<=\p{IsWhite_Space})")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.substring(w, 2, 2**31 - 1))), "")
