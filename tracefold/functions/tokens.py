"""Flattening multi-valued export cells into one row per token.

A cell holds one token per nested header, separated by commas. An empty cell
is one empty token and a NULL cell holds none. Every field is flattened in a
single generator so a table is scanned once however many fields are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_cell(c) -> Column:
    """Tokens of a cell: split at every comma, empty pieces kept."""
    return F.split(F.col(c) if isinstance(c, str) else c, ",", -1)


def whole_cell(c) -> Column:
    """A cell as a single token (NULL stays NULL), typed like ``split_cell``."""
    return F.split(F.col(c) if isinstance(c, str) else c, "(?!)", -1)


def field_cells(fields: Iterable[str], extra: Sequence[tuple[str, Column]] = (), *, coded: bool = False) -> Column:
    """Array of (field, tokens) structs, one per field, for a single generator.

    With ``coded`` the field is its position in the list (a tinyint named
    ``fid``), which makes grouping on it much cheaper than on its name.
    """
    cols = [(f, split_cell(f)) for f in fields] + list(extra)
    if coded:
        return F.array(*[F.struct(F.lit(i).cast("tinyint").alias("fid"), expr.alias("tokens"))
                         for i, (_, expr) in enumerate(cols)])
    return F.array(*[F.struct(F.lit(name).alias("field"), expr.alias("tokens")) for name, expr in cols])


def explode_fields(
    df: DataFrame,
    fields: Iterable[str],
    keys: Sequence[str] = ("trace_id",),
    *,
    with_position: bool = False,
    keep_null_cells: bool = False,
    extra: Sequence[tuple[str, Column]] = (),
    coded: bool = False,
) -> DataFrame:
    """One row per (key..., field, token).

    ``keep_null_cells`` emits one NULL token for a NULL cell, so that every
    (key, field) pair shows up downstream even when it has no token at all.
    ``extra`` adds pseudo-fields given as array-valued expressions. With
    ``coded`` the field column is ``fid``, the field's position in
    ``fields + extra``.
    """
    fields = list(fields)
    fcol = "fid" if coded else "field"
    if coded:
        # stack() emits (fid, tokens) rows without building an array of structs first.
        cols = [(f, split_cell(f)) for f in fields] + list(extra)
        args = [c for i, (_, expr) in enumerate(cols) for c in (F.lit(i).cast("tinyint"), expr)]
        base = df.select(*keys, F.stack(F.lit(len(cols)), *args).alias("fid", "tokens"))
    else:
        base = df.select(*keys, F.inline(field_cells(fields, extra, coded=coded)))
    tokens = F.col("tokens")
    if keep_null_cells:
        tokens = F.coalesce(tokens, F.array(F.lit(None).cast("string")))
    if with_position:
        out = base.select(*keys, fcol, F.posexplode(tokens).alias("pos", "token"))
        return out.select(*keys, fcol, (F.col("pos") + 1).cast("int").alias("position"), "token")
    return base.select(*keys, fcol, F.explode(tokens).alias("token"))
