"""Scalar, array and JSON column functions used by the report jobs.

All of them are native Spark expressions (no Python UDF), valid with ANSI mode on or off.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media ids whose traffic the conversion and click reports cover.
ALLOWED_MEDIA = (1, 3, 5, 7, 9)
# Lower-case fragments of a user agent that mark a phone or tablet platform.
MOBILE_KEYWORDS = ("iphone", "ipad", "windows phone", "android")
# Auction status codes reported on their own; every other code (and NULL) is "others".
STATUS_CODES = (1, 79, 80)


def url_host(url: Column) -> Column:
    """Host of a URL read as an absolute URI, case kept.

    NULL when the URL is NULL, has no scheme (``host/path``), holds an illegal character such as
    a space, or its host is not a valid name (for example with ``_``).
    """
    return F.try_parse_url(url, F.lit("HOST"))


def keyword_classify(text: Column, keywords: Sequence[str] = MOBILE_KEYWORDS,
                     match: str = "CatA", default: str = "Others") -> Column:
    """``match`` if the lower-cased text contains any keyword, else ``default`` (NULL included)."""
    low = F.lower(text)
    hit = reduce(lambda a, b: a | b, [low.contains(k) for k in keywords])
    return F.when(hit, F.lit(match)).otherwise(F.lit(default))


def format_tag(key: str, value: Column) -> Column:
    """``key:value`` label; NULL when the value is NULL."""
    return F.concat(F.lit(f"{key}:"), value.cast("string"))


def cpm_to_cost(cost_per_mille: Column) -> Column:
    """Cost per thousand impressions -> cost of one impression, as DOUBLE."""
    return cost_per_mille.cast("double") / F.lit(1000.0)


def log10_bin(x: Column, scale: float = 1.0) -> Column:
    """``floor(scale * log10(x))`` as INT; NULL for NULL or x <= 0."""
    xd = x.cast("double")
    return F.when(xd > 0, F.floor(F.lit(scale) * F.log10(xd)).cast("int"))


def bool_map(flag: Column, if_true, if_false) -> Column:
    """Recode a boolean through a two-entry literal map; NULL stays NULL."""
    return F.when(flag, F.lit(if_true)).when(~flag, F.lit(if_false))


def flag_if(cond: Column, if_true=1, if_false=0) -> Column:
    """Two-way conditional; a NULL condition takes the false branch."""
    return F.when(cond, F.lit(if_true)).otherwise(F.lit(if_false))


def case_chain(rules: Iterable[tuple[Column, object]], default: object = "others") -> Column:
    """Ordered rules, first match wins; a NULL condition never matches; no rules -> default."""
    rules = list(rules)
    if not rules:
        return F.lit(default)
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d)


def bucket_others(code: Column, keep: Sequence[int] = STATUS_CODES, other: str = "others") -> Column:
    """Listed codes as text; every other value, NULL included, becomes ``other``."""
    return F.when(code.isin(list(keep)), code.cast("string")).otherwise(F.lit(other))


def any_true(arr: Column, field: str) -> Column:
    """1 if any element of the array has ``field`` true, else 0 (also for a NULL array)."""
    hit = F.exists(arr, lambda x: x.getField(field).eqNullSafe(F.lit(True)))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def nonempty_string(s: Column) -> Column:
    """True for a string of length > 0 (NULL and '' are dropped by a filter on it)."""
    return F.length(s) > 0


def nonempty_array(a: Column) -> Column:
    """True for an array with at least one element (NULL and [] dropped)."""
    return F.coalesce(F.array_size(a), F.lit(0)) > 0


def first_match(arr: Column, pred) -> Column:
    """The first element matching ``pred``, else NULL (never an index error)."""
    return F.get(F.filter(arr, pred), 0)


def distinct_by_fields(arr: Column, fields: Sequence[str]) -> Column:
    """Keep only ``fields`` of each struct element, then drop repeated elements within the row.

    NULL field values compare equal, as in ``array_distinct``.
    """
    return F.array_distinct(
        F.transform(arr, lambda x: F.struct(*[x.getField(f).alias(f) for f in fields]))
    )


#: Name of the element that closes the array around a parsed JSON document.
_END = "_end_of_document"


def json_member_text(doc: Column, member: str) -> Column:
    """Raw JSON text of a top-level member; NULL if the document is not one valid JSON object.

    The document is parsed as the first of two elements of an array, the second being a marker of
    our own.  Truncated documents, text after the end (a closing bracket too), a second document,
    single quotes and the numbers ``NaN`` and ``Infinity`` all give NULL, wherever the member stands.
    """
    parsed = F.from_json(F.concat(F.lit("["), doc, F.lit(f',{{"{_END}": true}}]')),
                         f"ARRAY<STRUCT<`{member}`: STRING, {_END}: BOOLEAN>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(parsed) == 2) & parsed.getItem(1).getField(_END)
    return F.when(whole, parsed.getItem(0).getField(member))


def json_typed(text: Column, ddl: str) -> Column:
    """Parse JSON text into a typed value; a single object read as an array becomes one element."""
    return F.from_json(text, ddl)


def hex_lower(b: Column) -> Column:
    """Lower-case hex of a binary value (NULL stays NULL)."""
    return F.lower(F.hex(b))
