"""Join operators of the enrichment pipeline.

* :func:`lookup_join`     - add columns from a small key/value table; a miss fails
* :func:`left_join_first` - left join to at most one right row per key
* :func:`nest_join`       - attach every matching child row as an array of structs
* :func:`cogroup`         - gather the rows of several tables per key

All are equi-joins planned by Catalyst. Small lookup tables are broadcast only
after their size is checked; every other join is left to the planner, which
with adaptive execution broadcasts a side whose measured size is small and
splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table that lookup_join copies to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_MATCH = "__ordernest_match"


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """Whether Catalyst's size estimate for ``df`` (from file statistics, no
    job) is at most ``max_bytes`` and its row estimate, when known, at most
    ``max_rows``."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
    except AttributeError:
        return False  # no JVM plan to inspect (a remote session): leave it to adaptive execution
    size = int(str(stats.sizeInBytes()))
    rows = stats.rowCount()
    row_count = int(str(rows.get())) if rows.isDefined() else None
    return size <= max_bytes and (row_count is None or row_count <= max_rows)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if :func:`fits_broadcast`; otherwise
    return it unmarked, to be joined by shuffle (or broadcast later by
    adaptive execution if its measured size is small)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def aggregate_by_key(df: DataFrame, keys: str | Sequence[str], *aggs: Column) -> DataFrame:
    """``df.groupBy(keys).agg(*aggs)`` (distinct keys when no aggregate is
    given), partitioned so that a later join on ``keys`` shuffles it again.

    Grouping by the key and a hash of it makes the same groups, but the result
    does not count as partitioned by the key. A join on the key then shuffles
    both of its inputs itself, which is what lets adaptive execution split the
    partition of a hot key on the other side.
    """
    cols = [F.col(k) for k in _keys(keys)]
    grouped = df.groupBy(*cols, F.xxhash64(*cols).alias("__ordernest_h"))
    out = grouped.agg(*aggs) if aggs else grouped.agg(F.count(F.lit(1)).alias("__ordernest_n")).drop("__ordernest_n")
    return out.drop("__ordernest_h")


def first_per_key(df: DataFrame, on: str | Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by``, by default every non-key
    column ascending with NULLs first, so the choice is deterministic.

    ``row_number() == 1`` is planned as a partial per-key limit before the
    shuffle, so a key repeated many times moves only one row per partition.
    """
    keys = _keys(on)
    order = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    if not order_cols:
        return df.dropDuplicates(keys)
    # Partitioned by the key and a hash of it: the same groups as by the key
    # alone, but the result does not count as partitioned by the key, so a
    # join on the key shuffles both sides itself and adaptive execution can
    # split a skewed key's partition of the other side.
    w = Window.partitionBy(*[F.col(k) for k in keys], F.xxhash64(*[F.col(k) for k in keys])).orderBy(*order_cols)
    rn = "__ordernest_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def _join_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = term if cond is None else cond & term
    return cond


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    value: str | Sequence[str],
    name: str | Sequence[str] | None = None,
    on_missing: str = "error",
    dim_on: str | Sequence[str] | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``value`` columns of ``dim`` (renamed to ``name``) to every row of ``df``.

    ``on`` names the key columns of ``df``; ``dim_on`` those of ``dim`` (default
    the same names). The lookup table is cut to one row per key and broadcast
    when its size estimate allows (:func:`fits_broadcast`). A row whose key is NULL or
    absent from the table fails the job when ``on_missing="error"``; with
    ``on_missing="null"`` it gets NULLs. The key columns of ``df`` are kept and
    one output row is produced per input row.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    left_keys = _keys(on)
    right_keys = _keys(dim_on) if dim_on is not None else left_keys
    values = _keys(value)
    names = _keys(name) if name is not None else values
    if len(names) != len(values):
        raise ValueError("name and value must have the same length")
    renamed = [f"__ordernest_k{i}" for i in range(len(right_keys))]
    table = dim.select(
        *[F.col(k).alias(r) for k, r in zip(right_keys, renamed)],
        *[F.col(v).alias(f"__ordernest_v{i}") for i, v in enumerate(values)],
    )
    small = fits_broadcast(table, max_broadcast_rows)
    if small:
        # a table that will be broadcast anyway is cut to one row per key in a
        # single partition, without a shuffle
        table = table.coalesce(1)
    table = first_per_key(table, renamed).withColumn(_MATCH, F.lit(True))
    if small:
        table = F.broadcast(table)
    cond = None
    for lk, rk in zip(left_keys, renamed):
        term = df[lk] == table[rk]
        cond = term if cond is None else cond & term
    joined = df.join(table, cond, "left")
    outputs = {n: F.col(f"__ordernest_v{i}") for i, n in enumerate(names)}
    if on_missing == "error":
        missing_key = F.concat_ws(",", *[F.coalesce(df[k].cast("string"), F.lit("NULL")) for k in left_keys])
        miss = F.when(F.col(_MATCH).isNull(), F.raise_error(
            F.concat(F.lit(f"lookup of {', '.join(names)}: no entry for key "), missing_key)))
        # as a filter the check runs even if no looked-up column is read; in the
        # values it survives a later filter on them, which may come first
        joined = joined.where(miss.otherwise(F.lit(True)))
        outputs = {n: miss.otherwise(v) for n, v in outputs.items()}
    kept = [df[c] for c in df.columns if c not in names]
    return joined.select(*kept, *[col.alias(n) for n, col in outputs.items()])


def left_join_first(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    order_by: Sequence[Column | str] | None = None,
    unique: bool = False,
    keep_key: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Left join to at most one right row per key, merging the right columns in.

    Every left row appears exactly once. Several right rows with one key are
    cut to the first by ``order_by`` (see :func:`first_per_key`); pass
    ``unique=True`` when the right key is known to be unique to skip that step.
    On a match the right value of a column present on both sides wins, even
    when it is NULL; without a match the left value stays. The key columns are
    dropped unless ``keep_key``. NULL keys match only with ``null_safe``.
    """
    keys = _keys(on)
    if not unique:
        right = first_per_key(right, keys, order_by)
    right = right.withColumn(_MATCH, F.lit(True))
    cond = _join_condition(left, right, keys, null_safe)
    joined = left.join(right, cond, "left")
    right_cols = [c for c in right.columns if c not in keys and c != _MATCH]
    out: list[Column] = []
    for c in left.columns:
        if c in keys:
            if keep_key:
                out.append(left[c].alias(c))
        elif c in right_cols:
            out.append(F.when(right[_MATCH].isNotNull(), right[c]).otherwise(left[c]).alias(c))
        else:
            out.append(left[c])
    out.extend(right[c] for c in right_cols if c not in left.columns)
    return joined.select(*out)


def nest_join(
    parent: DataFrame,
    child: DataFrame,
    on: str | Sequence[str],
    name: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Attach to every parent row the array of its matching child rows.

    Children are aggregated per key *before* the join (partial aggregation
    runs map-side), so a parent without children gets an empty array, never
    NULL and never one all-NULL element. Children whose key has no parent are
    dropped; duplicate children and duplicate parents are all kept. Elements
    are sorted by their fields in ``order_by`` order (default: the child's
    column order), so the result does not depend on partitioning. The array
    replaces a parent column called ``name``. One key's children form one
    array, so they must fit in one row.
    """
    keys = _keys(on)
    fields = [c for c in child.columns if c not in keys]
    if order_by is not None:
        fields = list(order_by) + [c for c in fields if c not in order_by]
    element = F.struct(*[F.col(c) for c in fields])
    nested = child.groupBy(*keys).agg(F.sort_array(F.collect_list(element)).alias(name))
    element_type = nested.schema[name].dataType
    base = parent.drop(name) if name in parent.columns else parent
    joined = base.join(nested, keys, "left")
    cols = [F.col(c) for c in base.columns]
    return joined.select(*cols, F.coalesce(F.col(name), F.array().cast(element_type)).alias(name))


def cogroup(tables: dict[str, DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Gather each tagged table's rows per key: the key columns plus one
    array of structs per tag, empty where the key is absent from that table.

    Each table is aggregated on its own (map-side first), then the per-key
    results are full-outer-joined. As with :func:`nest_join`, one key's rows
    of a table form one array.
    """
    keys = _keys(on)
    result: DataFrame | None = None
    types = {}
    for tag, df in tables.items():
        fields = [c for c in df.columns if c not in keys]
        grouped = df.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias(tag))
        types[tag] = grouped.schema[tag].dataType
        if result is None:
            result = grouped
        else:
            result = result.join(grouped, keys, "full")
    assert result is not None, "cogroup needs at least one table"
    return result.select(
        *[F.col(k) for k in keys],
        *[F.coalesce(F.col(t), F.array().cast(types[t])).alias(t) for t in tables],
    )
