"""Text cleaning expressions, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tab and no-break space
# included); (?U) makes Java's \s follow the Unicode White_Space property.
EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"
# Alternating pieces: a maximal run of letters, or a maximal run of anything else.
LETTER_OR_OTHER_RUNS = r"\p{L}+|\P{L}+"
STARTS_WITH_LETTER = r"^\p{L}"


def strip_unicode(col: Column) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def title_letter_runs(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Characters outside letter runs (digits, apostrophes, hyphens, inner
    spaces) are kept as they are, so ``o'brien`` becomes ``O'Brien``.
    """
    pieces = F.regexp_extract_all(col, F.lit(LETTER_OR_OTHER_RUNS), 0)
    titled = F.transform(
        pieces,
        lambda w: F.when(
            w.rlike(STARTS_WITH_LETTER),
            F.concat(F.upper(w.substr(F.lit(1), F.lit(1))), F.lower(w.substr(F.lit(2), F.length(w)))),
        ).otherwise(w),
    )
    return F.array_join(titled, "")


def normalize_name(col: Column) -> Column:
    """Strip surrounding white space, then title-case each letter run."""
    return title_letter_runs(strip_unicode(col))


def first_upper_rest_lower(col: Column) -> Column:
    """``Jane Doe`` -> ``JANE doe``: the text before the first space in upper
    case and the remainder in lower case; without a space, all upper case."""
    pos = F.locate(" ", col)
    return F.when(pos == 0, F.upper(col)).otherwise(
        F.concat(F.upper(col.substr(F.lit(1), pos - 1)), F.lower(col.substr(pos, F.length(col)))))
