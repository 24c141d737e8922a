"""Display labels and label matching."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_label(slug: Column | str) -> Column:
    """Turn a metric slug into its stored label.

    Underscores become spaces; in every run of letters the first letter is
    upper-cased and the rest lower-cased, so ``the_3rd_warden`` becomes
    ``The 3Rd Warden`` and ``tz-vek_x`` becomes ``Tz-Vek X``.  The text is
    split into letter and non-letter runs, each letter run goes through
    ``initcap`` and the pieces are joined again, all inside the JVM.  Slugs of
    plain letters and underscores, nearly all there are, need no splitting.
    """
    col = F.col(slug) if isinstance(slug, str) else slug
    spaced = F.translate(col, "_", " ")
    pieces = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(col.rlike(r"\A[A-Za-z_]*\z"), F.initcap(spaced)).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), ""))


def contains_any(col: Column | str, fragments: Iterable[str]) -> Column:
    """True when ``col`` contains any fragment (case-sensitive); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    tests = [c.contains(F.lit(f)) for f in fragments]
    if not tests:
        return F.when(c.isNotNull(), F.lit(False))
    return reduce(lambda a, b: a | b, tests)


def matches_any_ci(col: Column | str, names: Iterable[str]) -> Column:
    """True when ``col`` equals one of ``names`` ignoring case (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).isin([n.lower() for n in names])


def simple_lower(text: Column | str) -> Column:
    """Lower case character by character, whatever stands around each.

    Unlike ``lower``, a sigma at the end of a word becomes an ordinary one,
    and a dotted capital I becomes a plain i.
    """
    characters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.transform(characters, lambda c: F.when(c == "\u0130", "i").otherwise(F.lower(c))), "")
