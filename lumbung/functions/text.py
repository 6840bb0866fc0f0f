"""Text normalisation of names, codes and places."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legal-form prefixes that mark a customer as a company (Indonesian PT, CV and UD).
COMPANY_PREFIXES = ("PT", "CV", "UD")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sentence_case(col: str | Column) -> Column:
    """Trims spaces, upper-cases the first character and lower-cases the rest.

    `DKI JAKARTA` gives `Dki jakarta`; unlike `initcap`, later words stay lower-case.
    """
    t = F.trim(_c(col))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def company_flag(col: str | Column, prefixes: Sequence[str] = COMPANY_PREFIXES) -> Column:
    """1 if the trimmed name starts with one of `prefixes` as a whole word, in any case, else 0.

    The prefix must not be followed by a letter, digit or underscore, so `PT. Maju`
    and `cv Maju` are companies while `Udin` and `Ptolema` are not. NULL gives 0.
    """
    alternatives = "|".join(prefixes)
    pattern = rf"^(?i)({alternatives})([^\p{{L}}\p{{Nd}}_]|$)"
    return F.coalesce(F.trim(_c(col)).rlike(pattern), F.lit(False)).cast("int")


def normalize_codes(
    df: DataFrame, trim: Iterable[str] = (), upper: Iterable[str] = ()
) -> DataFrame:
    """Trims and/or upper-cases the listed columns in place."""
    trim, upper = set(trim), set(upper)
    changes = {}
    for name in trim | upper:
        c = F.col(name)
        if name in trim:
            c = F.trim(c)
        if name in upper:
            c = F.upper(c)
        changes[name] = c
    return df.withColumns(changes) if changes else df


def normalize_places(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Sentence-cases the listed place columns in place."""
    return df.withColumns({c: sentence_case(c) for c in cols})
