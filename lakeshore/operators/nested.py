"""Flattening of nested structs into one level of columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, path: tuple[str, ...]) -> list[tuple[tuple[str, ...], str]]:
    out = []
    for field in schema.fields:
        here = (*path, field.name)
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(field.dataType, here))
        else:
            out.append((here, field.name if len(path) == 0 else f"{path[-1]}_{field.name}"))
    return out


def flatten(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One column per leaf, named after the leaf's immediate parent only.

    ``grupo.divisao.secao.id`` becomes ``secao_id``; top-level leaves keep
    their names. A NULL struct gives NULL for every leaf below it and the row
    is kept. Two leaves mapping to one name is an error. Columns named in
    ``keep`` pass through unchanged, in front.
    """
    nested = StructType([f for f in df.schema.fields if f.name not in keep])
    leaves = _leaves(nested, ())
    names = [name for _, name in leaves]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattening would repeat column names: {dupes}")
    cols: list[Column] = []
    for path, name in leaves:
        c = F.col(path[0])
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(name))
    return df.select(*keep, *cols)
