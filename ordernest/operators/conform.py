"""Type a possibly nested table against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bare(dtype: T.DataType) -> T.DataType:
    """The type without nullability flags and field metadata."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _bare(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_bare(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(_bare(dtype.keyType), _bare(dtype.valueType))
    return dtype


def _has_required(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return any(not f.nullable or _has_required(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_required(dtype.elementType)
    return False


def _conform(col: Column, have: T.DataType, want: T.DataType, path: str) -> Column:
    if _bare(have) == _bare(want) and not _has_required(want):
        return col
    if isinstance(want, T.StructType):
        if not isinstance(have, T.StructType):
            raise TypeError(f"{path}: expected a struct, found {have.simpleString()}")
        have_fields = {f.name: f for f in have.fields}
        extra = set(have_fields) - {f.name for f in want.fields}
        if extra:
            raise ValueError(f"{path}: fields not in the declared schema: {sorted(extra)}")
        parts = []
        for f in want.fields:
            sub = f"{path}.{f.name}" if path else f.name
            if f.name in have_fields:
                value = _conform(col.getField(f.name), have_fields[f.name].dataType, f.dataType, sub)
            else:
                value = F.lit(None).cast(f.dataType)
            if not f.nullable:
                value = F.coalesce(value, F.raise_error(F.lit(f"required field {sub} is NULL")))
            parts.append(value.alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(want)).otherwise(F.struct(*parts)) if path else F.struct(*parts)
    if isinstance(want, T.ArrayType):
        if not isinstance(have, T.ArrayType):
            raise TypeError(f"{path}: expected an array, found {have.simpleString()}")
        return F.transform(col, lambda x: _conform(x, have.elementType, want.elementType, path + "[]"))
    if have == want:
        return col
    return col.cast(want)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, by name and in order.

    Values are cast by name at every nesting level (structs inside arrays
    included); declared fields the data lacks become NULL, undeclared fields are
    an error, and a NULL in a non-nullable field fails the job. A column whose
    type already matches (names, order and types) passes through untouched, so
    arrays are not rebuilt element by element. Field descriptions
    (``metadata["comment"]``) are attached to the top-level output columns.
    """
    have = {f.name: f for f in df.schema.fields}
    extra = set(have) - {f.name for f in schema.fields}
    if extra:
        raise ValueError(f"columns not in the declared schema: {sorted(extra)}")
    cols = []
    for f in schema.fields:
        if f.name in have:
            value = _conform(F.col(f.name), have[f.name].dataType, f.dataType, f.name)
            if isinstance(f.dataType, T.StructType):
                value = F.when(F.col(f.name).isNull(), F.lit(None).cast(f.dataType)).otherwise(value)
        else:
            value = F.lit(None).cast(f.dataType)
        if not f.nullable:
            value = F.coalesce(value, F.raise_error(F.lit(f"required field {f.name} is NULL")))
        cols.append(value.alias(f.name, metadata=f.metadata))
    return df.select(*cols)
