"""Label cleaning as column expressions.

A label is cleaned the way the warehouse has always cleaned it: every maximal
run of cased letters is title-cased (first letter upper, rest lower), other
characters are kept, and then outer whitespace is removed. Spark's ``initcap``
only starts words after a space and ``trim`` only removes ASCII spaces, so
both are built here from regular expressions, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode upper-, lower- and titlecase letters: the characters that form a word.
CASED = r"\p{Lu}\p{Ll}\p{Lt}"
RUNS = rf"([{CASED}]+|[^{CASED}]+)"
# Whitespace removed from both ends: Java's \s, the file/group/record/unit
# separators U+001C-U+001F, next-line U+0085 and every Unicode separator.
OUTER_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"
INNER_SPACE_RUN = r"[\s\x1c-\x1f\x85\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest."""
    runs = F.regexp_extract_all(_col(c), F.lit(RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(rf"^[{CASED}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, keeping inner whitespace."""
    return F.regexp_replace(_col(c), rf"^{OUTER_SPACE}+|{OUTER_SPACE}+$", "")


def clean_label(c: Column | str) -> Column:
    """Title case by letter runs, then outer whitespace removed; NULL stays NULL."""
    return strip_outer(title_case(c))


def fold_text(c: Column | str) -> Column:
    """Lower-case and collapse inner whitespace runs to one space, for near-duplicate search."""
    return F.regexp_replace(F.lower(_col(c)), INNER_SPACE_RUN, " ")


def code_point_length(c: Column | str) -> Column:
    """Length in code points after trailing spaces are removed, as a width check counts it."""
    return F.length(F.rtrim(_col(c)))
