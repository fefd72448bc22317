"""Native column expressions for the scalar steps of the jobs.

All of these stay inside the JVM (no Python UDF), so they run in whole-stage
code generation next to the scans and joins that use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Spark's trim only removes spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Collapse white-space runs to one space and trim."""
    return strip(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def clean_county(c) -> Column:
    """Remove every 'County' (case-sensitive) and trim; names without it stay as they are."""
    c = _col(c)
    return F.when(c.contains("County"), strip(F.replace(c, F.lit("County"), F.lit("")))).otherwise(c)


def zip_clean(c) -> Column:
    """Left-pad an all-digit ZIP shorter than five with zeros (number cells lose them)."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,4}\z"), F.lpad(c, 5, "0")).otherwise(c)


def section_urls(url) -> tuple[Column, Column]:
    """Economy and housing addresses derived from a ZIP overview address."""
    parts = F.split(_col(url), "zip-code")
    ok = F.size(parts) >= 2
    economy = F.when(ok, F.concat(F.get(parts, 0), F.lit("economy/zip-code"), F.get(parts, 1)))
    housing = F.when(ok, F.concat(F.get(parts, 0), F.lit("housing/zip-code"), F.get(parts, 1)))
    return economy, housing


def repair_map_link(link) -> Column:
    """Cut the fragment from the first '#' through the next '+'; anything from a
    second '#' on is dropped.  A link with '#' but no '+' after it cannot be
    repaired and gives null; a link without '#' is unchanged."""
    link = _col(link)
    parts = F.split(link, "#")
    fragment = F.get(parts, 1)
    rest = F.get(F.split(fragment, "[+]", 2), 1)
    return (
        F.when(~link.contains("#"), link)
        .when(fragment.contains("+"), F.concat(F.get(parts, 0), rest))
        .otherwise(F.lit(None).cast("string"))
    )


def parse_amount(text) -> Column:
    """Trim, drop '$' and ',', and read a signed whole number that fits in 64 bits."""
    digits = F.translate(strip(text), "$,", "")
    return F.when(digits.rlike(r"^[+-]?[0-9]+\z"), digits.try_cast("long"))


def clean_label(text) -> Column:
    """Delete '-' and '.', then trim."""
    return strip(F.translate(_col(text), "-.", ""))


def match_key(text) -> Column:
    """Text before the first '(', trimmed and lower-cased."""
    return F.lower(strip(F.substring_index(_col(text), "(", 1)))


def first_token(text) -> Column:
    """Text before the first space, or all of it."""
    return F.substring_index(_col(text), " ", 1)


def percent_suffix(text) -> Column:
    """Append '%'; null stays null."""
    return F.concat(_col(text), F.lit("%"))


def zip_to_map(keys, values) -> Column:
    """Pair two lists by position up to the shorter one; the last repeat of a key wins.

    Null keys are left out (a map cannot hold them).  Read the result with
    ``try_element_at`` so an absent key gives null.
    """
    keys, values = _col(keys), _col(values)
    n = F.least(F.size(keys), F.size(values))
    k = F.slice(keys, 1, n)
    v = F.slice(values, 1, n)
    pairs = F.transform(k, lambda x, i: F.struct(x.alias("key"), F.get(v, i).alias("value")))
    def repeated_later(p, i):
        # array_contains is null when the rest holds a null but not the key: not repeated.
        later = F.slice(k, i + 2, F.greatest(n, F.lit(1)))
        return F.coalesce(F.array_contains(later, p["key"]), F.lit(False))

    kept = F.filter(pairs, lambda p, i: p["key"].isNotNull() & ~repeated_later(p, i))
    return F.map_from_entries(kept)
