"""Text normalisation of product descriptions.

Two equivalent implementations of the same rule: :func:`normalize_description` runs as an
Arrow-batched pandas UDF that normalises each distinct text of a batch once (descriptions
repeat heavily, and long free-text cells are costly to split with regular expressions on the
JVM); :func:`normalize_description_expr` is the same rule in built-in Spark functions.
"""

from __future__ import annotations

import itertools
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regular-expression class, and outer runs of it.
_WS_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_OUTER_SPACE = f"^{_WS_CLASS}+|{_WS_CLASS}+$"
# A maximal run of letters or a maximal run of non-letters.
_RUNS = r"(\p{L}+|\P{L}+)"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _OUTER_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for text that is empty or white space only (NULL stays NULL).

    Most text begins with a visible ASCII character, which needs no search.
    """
    return ~(F.ascii(c).between(33, 126) | c.rlike(_WS_CLASS.replace("[", "[^", 1)))


def title_case_text(s: str) -> str:
    """Capitalise the first letter of every run of letters and lower-case the rest of the run.

    Any non-letter starts a new word: ``JACK'S T-LIGHT 3D`` becomes ``Jack'S T-Light 3D``.
    The first letter takes its title-case form (``ß`` gives ``Ss``), and ``İ`` becomes a plain
    ``i`` inside a word (its full lower-case form ends with a mark that isn't a letter), so
    normalising twice changes nothing.
    """
    parts = []
    for is_letter, run in itertools.groupby(s, key=str.isalpha):
        chunk = "".join(run)
        parts.append(chunk[0].title() + chunk[1:].replace("İ", "i").lower() if is_letter else chunk)
    return "".join(parts)


def normalize_text(s: str) -> str:
    """Outer white space removed, then title-cased."""
    return title_case_text(s.strip(WHITE_SPACE))


def _normalize_batch(values: pd.Series) -> pd.Series:
    mapping = {v: normalize_text(v) for v in values.dropna().unique()}
    return values.map(mapping)


_normalize_udf = None


def normalize_description(c: Column) -> Column:
    """Outer white space removed, then title-cased; each distinct text of a batch is done once."""
    global _normalize_udf
    if _normalize_udf is None:
        # Ship the rule with the task, so executors need no installed copy of this package.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        _normalize_udf = F.pandas_udf(_normalize_batch, "string")
    return _normalize_udf(c)


def title_case(c: Column) -> Column:
    """:func:`title_case_text` in built-in Spark functions."""
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.initcap(F.substring(r, 1, 1)), F.lower(F.replace(F.substring(r, 2, 1 << 30), F.lit("İ"), F.lit("i")))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def normalize_description_expr(c: Column) -> Column:
    """:func:`normalize_text` in built-in Spark functions."""
    return title_case(strip_space(c))
