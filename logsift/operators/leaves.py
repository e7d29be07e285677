"""Leaves of a nested schema, and per-row expressions evaluated at a leaf path.

A leaf path is a tuple of steps ``(field name, is_array)``: ``.`` enters a struct, ``[]`` an
array.  Structs and arrays of structs are entered; any other array is one leaf ``x[]`` typed by
its element, and a map is one opaque leaf.  The schema is walked on the driver (metadata only)
and each leaf compiles to native higher-order expressions (``exists``, ``aggregate``,
``transform``), so profiling a table is one scan whatever the number of leaves.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DataType, DoubleType, FloatType, MapType, StructField, StructType,
    TimestampNTZType, TimestampType,
)

_PLAIN = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def quote(name: str) -> str:
    return name if _PLAIN.match(name) else "`" + name.replace("`", "``") + "`"


def sql_type(dt: DataType) -> str:
    """SQL DDL spelling with upper-case type names, e.g. ``STRUCT<a: INT, b: ARRAY<STRING>>``."""
    if isinstance(dt, StructType):
        return "STRUCT<" + ", ".join(f"{quote(f.name)}: {sql_type(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, ArrayType):
        return f"ARRAY<{sql_type(dt.elementType)}>"
    if isinstance(dt, MapType):
        return f"MAP<{sql_type(dt.keyType)}, {sql_type(dt.valueType)}>"
    return dt.simpleString().upper()


@dataclass(frozen=True)
class Leaf:
    steps: tuple[tuple[str, bool], ...]
    dtype: DataType          # the leaf's own type (element type for a terminal array)
    pruned: StructField      # the root field pruned to this leaf's path

    @property
    def name(self) -> str:
        return ".".join(quote(n) + ("[]" if arr else "") for n, arr in self.steps)

    @property
    def type_name(self) -> str:
        return sql_type(self.dtype)

    @property
    def ddl(self) -> str:
        return f"{quote(self.pruned.name)} {sql_type(self.pruned.dataType)}"

    @property
    def is_map(self) -> bool:
        return isinstance(self.dtype, MapType)


def schema_leaves(schema: StructType) -> list[Leaf]:
    """Every leaf of a schema, depth-first in schema order."""
    out: list[Leaf] = []
    for f in schema.fields:
        out += _leaves(f, ())
    return out


def _leaves(field: StructField, prefix: tuple, wrap=lambda f: f) -> list[Leaf]:
    dt = field.dataType
    if isinstance(dt, StructType):
        out = []
        for child in dt.fields:
            out += _leaves(child, prefix + ((field.name, False),),
                           lambda c, n=field.name, w=wrap: w(StructField(n, StructType([c]), True)))
        return out
    if isinstance(dt, ArrayType) and isinstance(dt.elementType, StructType):
        out = []
        for child in dt.elementType.fields:
            out += _leaves(child, prefix + ((field.name, True),),
                           lambda c, n=field.name, w=wrap: w(StructField(n, ArrayType(StructType([c]), True), True)))
        return out
    leaf_type = dt.elementType if isinstance(dt, ArrayType) else dt
    return [Leaf(prefix + ((field.name, isinstance(dt, ArrayType)),), leaf_type, wrap(StructField(field.name, dt, True)))]


def _root(leaf: Leaf) -> Column:
    return F.col(quote(leaf.steps[0][0]))


def _walk(col: Column, steps: tuple, at_leaf: Callable[[Column, bool], Column],
          through_array: Callable[[Column, Callable[[Column], Column]], Column]) -> Column:
    """Fold ``steps`` (after the first) over ``col``.

    ``at_leaf(value, is_array)`` is applied at the last step; ``through_array(arr, f)`` combines
    ``f`` over the elements of an intermediate array.
    """
    (name, is_array), rest = steps[0], steps[1:]
    if not rest:
        return at_leaf(col, is_array)
    if is_array:
        return through_array(col, lambda x: _walk(x.getField(rest[0][0]), rest, at_leaf, through_array))
    return _walk(col.getField(rest[0][0]), rest, at_leaf, through_array)


def has_value(leaf: Leaf) -> Column:
    """True if the row holds a non-NULL value at the leaf, looking inside intermediate arrays
    but not inside the final array or map (an empty final array counts as filled)."""
    return F.coalesce(_walk(
        _root(leaf), leaf.steps,
        lambda v, _arr: v.isNotNull(),
        lambda arr, f: F.coalesce(F.exists(arr, lambda x: F.coalesce(f(x), F.lit(False))), F.lit(False)),
    ), F.lit(False))


def element_count(leaf: Leaf) -> Column:
    """Number of elements at the leaf in one row (INT, never NULL).

    A scalar or map counts 1 if non-NULL; a final array its size including NULL elements; a
    NULL struct or array 0; an intermediate array the sum over its elements.
    """
    def at_leaf(v: Column, is_array: bool) -> Column:
        if is_array:
            return F.coalesce(F.array_size(v), F.lit(0))
        return F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0))

    def through(arr: Column, f) -> Column:
        return F.coalesce(F.aggregate(arr, F.lit(0), lambda acc, x: acc + F.coalesce(f(x), F.lit(0))), F.lit(0))

    return _walk(_root(leaf), leaf.steps, at_leaf, through).cast("int")


def _comparable_text(v: Column, dt: DataType) -> Column:
    """Text form of a value that is equal exactly when the values are equal."""
    if isinstance(dt, BinaryType):
        return F.hex(v)
    if isinstance(dt, (DoubleType, FloatType)):
        return F.when(v == 0, F.lit("0")).otherwise(v.cast("string"))
    if isinstance(dt, (TimestampType, TimestampNTZType)):
        return F.unix_micros(v.cast("timestamp")).cast("string")
    if isinstance(dt, (StructType, ArrayType)):
        return F.to_json(v)
    return v.cast("string")


def leaf_values(leaf: Leaf) -> Column:
    """All non-NULL values at the leaf in one row, looking inside every array including the
    final one, as comparable text (array of strings, never NULL)."""
    def at_leaf(v: Column, is_array: bool) -> Column:
        if is_array:
            vals = F.filter(v, lambda x: x.isNotNull())
            return F.coalesce(F.transform(vals, lambda x: _comparable_text(x, leaf.dtype)), F.array().cast("array<string>"))
        return F.when(v.isNotNull(), F.array(_comparable_text(v, leaf.dtype))).otherwise(F.array().cast("array<string>"))

    def through(arr: Column, f) -> Column:
        inner = F.transform(F.filter(arr, lambda x: x.isNotNull()), lambda x: F.coalesce(f(x), F.array().cast("array<string>")))
        return F.coalesce(F.flatten(inner), F.array().cast("array<string>"))

    return _walk(_root(leaf), leaf.steps, at_leaf, through)


def leaf_shape(leaf: Leaf) -> Column:
    """Per-element counts along the leaf's intermediate array, as concatenated digits.

    '' when the intermediate array (or a parent) is NULL or empty.
    """
    def at_leaf(v: Column, is_array: bool) -> Column:
        if is_array:
            return F.coalesce(F.array_size(v), F.lit(0)).cast("string")
        return F.when(v.isNotNull(), F.lit("1")).otherwise(F.lit("0"))

    def through(arr: Column, f) -> Column:
        return F.coalesce(F.array_join(F.transform(arr, lambda x: F.coalesce(f(x), F.lit("0"))), ""), F.lit(""))

    return F.coalesce(_walk(_root(leaf), leaf.steps, at_leaf, through), F.lit(""))


def find_leaf(schema: StructType, name: str) -> Leaf:
    for leaf in schema_leaves(schema):
        if leaf.name == name:
            return leaf
    raise KeyError(name)


def leaf_value_rows(leaf: Leaf) -> Column:
    """One element per non-NULL value at the leaf, typed as stored (for ``explode``)."""
    def at_leaf(v: Column, is_array: bool) -> Column:
        if is_array:
            return F.filter(v, lambda x: x.isNotNull())
        return F.when(v.isNotNull(), F.array(v))

    def through(arr: Column, f) -> Column:
        inner = F.transform(F.filter(arr, lambda x: x.isNotNull()), lambda x: f(x))
        return F.flatten(F.filter(inner, lambda x: x.isNotNull()))

    return _walk(_root(leaf), leaf.steps, at_leaf, through)
