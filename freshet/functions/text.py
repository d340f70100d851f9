"""Normalisation of place names and other manually entered labels."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_MISSING_VALUE_PATTERN = r"\A\p{IsWhite_Space}*+(?i:nan|none)?\p{IsWhite_Space}*+\z"
_STANDARD_NAME_PATTERN = (
    r"\A(?!Nan\z|None\z)[A-Z][a-z]*+(?:[ .'0-9-]++[A-Z][a-z]*+)*+\z"
)
# Matches a run of letters, or a symbol such as a Roman numeral that must stay uppercase.
_WORD_PATTERN = r"\p{L}++|\p{IsUppercase}"
_TEMP_MARKER_PATTERN = r"\A_|(?<= )_| (?!_)"


def standard_name(name: Column) -> Column:
    """Trim and title-case ``name``. Blank strings, 'nan' and 'None' become null.

    Unlike with ``initcap``, any non-letter is a word boundary: "ma'ruve d.k. 2b" becomes
    "Ma'Ruve D.K. 2B". Most names are already normalised, so a fast path checks for those first.
    """
    return (
        F.when(name.rlike(_STANDARD_NAME_PATTERN), name)
        .when(name.rlike(_MISSING_VALUE_PATTERN), None)
        .otherwise(_capitalise_words(F.btrim(name, F.lit(WHITE_SPACE))))
    )


def standard_names(*columns: str) -> dict[str, Column]:
    """Apply :func:`standard_name` to each column, returning a mapping for ``withColumns``."""
    return {column: _standard_column(column) for column in columns}


def mentions_flood(kind: Column) -> Column:
    """Check whether a disaster type contains 'banjir' (flood), ignoring case; false for null."""
    return F.coalesce(F.lower(kind).contains("banjir"), F.lit(False))


@cache
def _standard_column(column: str) -> Column:
    return standard_name(F.col(column))


def _capitalise_words(text: Column) -> Column:
    """Title-case ``text``, adding temporary markers so ``initcap`` sees only words after a space.

    Splitting the text and using ``transform`` would be simpler, but a higher-order function
    disables whole-stage code generation for its entire projection.
    """
    escaped = F.concat(F.lit("_"), F.replace(text, F.lit(" "), F.lit(" _")))
    capitalised = F.initcap(F.regexp_replace(escaped, _WORD_PATTERN, " $0"))
    return F.regexp_replace(capitalised, _TEMP_MARKER_PATTERN, "")
