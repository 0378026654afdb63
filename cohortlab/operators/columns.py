"""Column selection and renaming by name, pattern and suffix."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_existing(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in the listed order."""
    present = [c for c in keep if c in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in present])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns, ignoring absent ones."""
    return df.drop(*[c for c in cols if c in df.columns])


def columns_matching(
    columns: Sequence[str],
    suffix: str | None = None,
    contains_all: Sequence[str] = (),
    contains_any: Sequence[str] = (),
) -> list[str]:
    """Names in schema order that end with ``suffix``, or whose lower-cased
    name holds every string of ``contains_all`` or any of ``contains_any``."""
    out = []
    for c in columns:
        low = c.lower()
        hit = False
        if suffix is not None and c.endswith(suffix):
            hit = True
        if contains_all and all(s in low for s in contains_all):
            hit = True
        if contains_any and any(s in low for s in contains_any):
            hit = True
        if hit:
            out.append(c)
    return out


def select_by_pattern(df: DataFrame, keep: Sequence[str] = (), **pattern) -> DataFrame:
    """``keep`` plus the columns picked by ``columns_matching``."""
    picked = columns_matching(df.columns, **pattern)
    names = list(keep) + [c for c in picked if c not in keep]
    return df.select(*[F.col(f"`{c}`") for c in names])


def suffix_columns(df: DataFrame, suffix: str, exclude: Iterable[str] = ("primary_key",)) -> DataFrame:
    """Append ``suffix`` to every column name except those excluded."""
    skip = set(exclude)
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns if c not in skip})


def normalize_header(name: str) -> str:
    """A header trimmed and cut at its first white space."""
    stripped = name.strip()
    parts = stripped.split()
    return parts[0] if parts else stripped


def header_plan(columns: Sequence[str]) -> list[tuple[str, str, bool]]:
    """(original, normalized, clash) per column, clash when two columns would
    get the same normalized name."""
    normalized = [normalize_header(c) for c in columns]
    counts: dict[str, int] = {}
    for n in normalized:
        counts[n] = counts.get(n, 0) + 1
    return [(o, n, counts[n] > 1) for o, n in zip(columns, normalized)]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized header; reject clashing names."""
    plan = header_plan(df.columns)
    clashes = sorted({n for _, n, clash in plan if clash})
    if clashes:
        raise ValueError(f"normalized headers clash: {clashes}")
    return df.toDF(*[n for _, n, _ in plan])
