"""Left equi-joins used to widen the person table.

Satellites grow with the person table and are always joined by a shuffle on
the key (sort-merge): a broadcast would hold them whole in the driver. Adaptive execution splits a skewed left side, but not the right
side of a left join, so keys that hold more than ``HOT_KEY_ROWS`` satellite
rows are found first (one aggregation of the key column) and only those keys
are salted: their satellite rows are dealt over several salt values and their
left rows are repeated once per salt. The tables of a join chain are measured
together in one job, and all of them are dealt into as many parts as the
largest needs, so that a task's share does not grow with the tables. Lookups are code lists whose size is
bounded by the domain; they are broadcast only after their row count has been
checked against a bound, and joined by shuffle beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is broadcast (a few megabytes); beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 50_000

# Satellite rows per key beyond which the key is salted, and the rows each
# salt value receives.
HOT_KEY_ROWS = 100_000
# Keys are first counted in this many groups, which shows at little cost that
# no key can be hot.
KEY_GROUPS = 65_536
# Rows that one task of a join chain receives from its largest table.
PART_ROWS = 250_000


_ROW_COUNTS: dict[tuple[str, int], int] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint when the table has at most ``max_rows`` rows, else the
    hint to join by shuffle, whatever the size of its files suggests.

    The count of a given lookup plan is taken once per application."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _ROW_COUNTS:
        _ROW_COUNTS[key] = df.count()
    return F.broadcast(df) if _ROW_COUNTS[key] <= max_rows else df.hint("merge")


_HOT_COUNTS: dict[tuple, int] = {}
# Rows with a key, and rows of the fullest group of keys.
_KEY_SIZES: dict[tuple, tuple[int, int]] = {}


def key_sizes(tables: Sequence[DataFrame], key: str = "primary_key") -> list[tuple[int, int]]:
    """Per table: its rows with a key, and those of its fullest group of keys,
    which no single key exceeds. One job measures all tables that were not
    measured before in this application."""
    ids = [(df.sparkSession.sparkContext.applicationId, df.semanticHash(), key) for df in tables]
    new = {i: df for i, df in zip(ids, tables) if i not in _KEY_SIZES}
    if new:
        group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("__g")
        keys = [df.filter(F.col(key).isNotNull()).select(F.lit(n).alias("__t"), group) for n, df in enumerate(new.values())]
        groups = reduce(DataFrame.unionByName, keys).groupBy("__t", "__g").count()
        found = {r["__t"]: (r["rows"], r["most"]) for r in groups.groupBy("__t").agg(F.sum("count").alias("rows"), F.max("count").alias("most")).collect()}
        _KEY_SIZES.update({i: found.get(n, (0, 0)) for n, i in enumerate(new)})
    return [_KEY_SIZES[i] for i in ids]


def join_parts(tables: Sequence[DataFrame], key: str = "primary_key") -> int | None:
    """Into how many parts to deal tables that are joined on ``key``; None for
    streams, and when one part per core is enough. A number is kept as it is,
    where adaptive execution would merge parts up to a size in bytes: a task
    sorts its rows of every table of the chain, and would then spill them."""
    if any(df.isStreaming for df in tables):
        return None
    parts = -(-max(rows for rows, _ in key_sizes(tables, key)) // PART_ROWS)
    return parts if parts > tables[0].sparkSession.sparkContext.defaultParallelism else None


def _hot_keys(right: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows and the salt count each needs."""
    return (
        right.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > hot_rows)
        .select(key, F.ceil(F.col("__n") / F.lit(hot_rows)).cast("int").alias("__salts"))
    )


def hot_key_count(right: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> int:
    """How many keys hold more than ``hot_rows`` rows; taken once per plan
    and application."""
    ck = (right.sparkSession.sparkContext.applicationId, right.semanticHash(), key, hot_rows)
    if ck not in _HOT_COUNTS:
        [(_, largest)] = key_sizes([right], key)
        _HOT_COUNTS[ck] = _hot_keys(right, key, hot_rows).count() if largest > hot_rows else 0
    return _HOT_COUNTS[ck]


def distinct_by_key(df: DataFrame, key: str = "primary_key", parts: int | None = None) -> DataFrame:
    """Distinct rows, dealt by ``key`` before they are compared: a join on the
    key then needs no second shuffle, and no task holds more than its share.
    ``parts`` comes from ``join_parts`` and is the same for all tables of a
    chain. Rows of hot keys, and streams, are dealt by the whole row instead."""
    if df.isStreaming or hot_key_count(df, key):
        return df.distinct()
    return (df.repartition(parts, F.col(key)) if parts else df.repartition(F.col(key))).distinct()


def left_join_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str = "primary_key",
    hot_rows: int = HOT_KEY_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` that stays balanced when a few
    keys hold a large share of the right rows.

    Right rows with a NULL key can match nothing and are dropped before the
    shuffle. ``source`` is the table that ``right`` was made from, with at
    least as many rows of each key: hot keys are looked for there first, where
    counting is cheap. Without hot keys this is the plain sort-merge join. With them, the join runs on (key, salt): each hot key's
    right rows are dealt over ``ceil(rows / hot_rows)`` salt values by a hash
    of the whole row (satellites are deduplicated first, so rows differ and
    the deal is even and repeatable), its left rows are repeated once per
    salt value, and every other key has the single salt 0. Each (left,
    right) pair is formed exactly once and no task receives much more than
    ``hot_rows`` right rows of one key. A hot key always has matches, so a
    repeated left row that found none in its salt is dropped; unmatched rows
    of other keys are kept as in any left join. Both sides are used once,
    so chained joins keep a linear plan."""
    r = right.filter(F.col(key).isNotNull())
    n_hot = 0 if source is not None and not hot_key_count(source, key, hot_rows) else hot_key_count(r, key, hot_rows)
    if n_hot == 0:
        return left.join(r.hint("merge"), on=key, how="left")
    hot = _hot_keys(r, key, hot_rows)
    if n_hot <= DEFAULT_BROADCAST_ROWS:
        hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in r.columns])
    right_t = (
        r.join(hot, on=key, how="left")
        .withColumn("__salt", F.coalesce(F.pmod(row_hash, F.col("__salts").cast("bigint")).cast("int"), F.lit(0)))
        .withColumn("__matched", F.lit(True))
        .drop("__salts")
    )
    left_t = left.join(hot, on=key, how="left").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1))
    )
    joined = left_t.join(right_t.hint("merge"), on=[key, "__salt"], how="left")
    kept = joined.filter(F.col("__salts").isNull() | F.col("__matched").isNotNull())
    return kept.drop("__salt", "__salts", "__matched")


def join_satellite(
    left: DataFrame,
    right: DataFrame,
    key: str = "primary_key",
    suffix: str | None = None,
    distinct: bool = True,
    source: DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Attach a satellite by a left join on ``key``.

    The satellite's exact repeats are removed first; names that clash with the
    left side must be made distinct through ``suffix``. A satellite that is
    distinct already names the table it was made from as ``source``."""
    r, source = (distinct_by_key(right, key, parts), right) if distinct else (right, source)
    if suffix:
        r = r.withColumnsRenamed({c: f"{c}{suffix}" for c in r.columns if c != key})
    clash = [c for c in r.columns if c != key and c in left.columns]
    if clash:
        raise ValueError(f"columns {clash} exist on both sides; pass a suffix")
    return left_join_by_key(left, r, key, source=source)


def join_lookup(
    left: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    columns: Sequence[str] | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep_right_key: bool = False,
) -> DataFrame:
    """Enrich from a dimension on exact key equality (NULL matches nothing).

    ``columns`` picks the dimension columns to bring; the dimension key is kept
    only when asked for. The dimension is deduplicated on its key."""
    cols = list(columns) if columns is not None else [c for c in lookup.columns if c != right_on]
    tmp_key = f"__lk_{right_on}"
    dim = lookup.select(F.col(right_on).alias(tmp_key), *[F.col(c) for c in cols])
    if keep_right_key:
        dim = dim.withColumn(right_on, F.col(tmp_key))
    dim = dim.dropDuplicates([tmp_key])
    dim = bounded_broadcast(dim, max_broadcast_rows)
    out = left.join(dim, left[left_on] == dim[tmp_key], "left").drop(tmp_key)
    return out


def join_coalesce(
    left: DataFrame, right: DataFrame, key: str = "primary_key", source: DataFrame | None = None
) -> DataFrame:
    """Left join in which each shared column keeps the left value and falls
    back to the right one; right-only columns are added."""
    shared = [c for c in right.columns if c != key and c in left.columns]
    r = right.select(
        key, *[F.col(c).alias(f"__r_{c}") if c in shared else F.col(c) for c in right.columns if c != key]
    )
    joined = left_join_by_key(left, r, key, source=source)
    for c in shared:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"__r_{c}")))
    return joined.drop(*[f"__r_{c}" for c in shared])


def join_membership_flag(
    left: DataFrame, other: DataFrame, key: str = "primary_key", flag: str = "member"
) -> DataFrame:
    """Add ``flag`` = 1 when the key occurs in ``other``, else 0.

    ``other`` is reduced to its distinct keys first, so repeated keys never
    multiply rows."""
    marks = other.select(key).distinct().withColumn("__mark", F.lit(1))
    return (
        left.join(marks.hint("merge"), on=key, how="left")
        .withColumn(flag, F.coalesce(F.col("__mark"), F.lit(0)).cast("int"))
        .drop("__mark")
    )
