"""Feature preparation: roles, cardinality, scaling, codes and statistic fills.

Learned state (vocabularies, means, medians, modes) is computed with one
distributed aggregation per estimator and is bounded by the number of
columns and their vocabularies, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.stats import exact_quantiles, group_modes

FORCED_CATEGORICAL = ("Categorie", "CATEAAV2020")


def feature_roles(
    schema: T.StructType,
    key: str = "primary_key",
    label: str = "target",
    split: str = "split",
    forced_categorical: Sequence[str] = FORCED_CATEGORICAL,
) -> list[tuple[str, str, int]]:
    """(column, role, position) for every column: key, label, split,
    categorical (text, boolean and forced codes) or numeric."""
    out = []
    forced = set(forced_categorical)
    for i, f in enumerate(schema.fields):
        if f.name == key:
            role = "key"
        elif f.name == label:
            role = "label"
        elif f.name == split:
            role = "split"
        elif f.name in forced or isinstance(f.dataType, (T.StringType, T.BooleanType)):
            role = "categorical"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "other"
        out.append((f.name, role, i))
    return out


def columns_with_role(schema: T.StructType, role: str, **kwargs) -> list[str]:
    return [c for c, r, _ in feature_roles(schema, **kwargs) if r == role]


def cardinality_filter(
    df: DataFrame, cols: Sequence[str], max_levels: int = 150, always_keep: Sequence[str] = ("AAV2020",)
) -> DataFrame:
    """Distinct non-NULL values (as text) of each column and whether it is
    kept: at most ``max_levels`` values, or listed in ``always_keep``."""
    keep = set(always_keep)
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols])).alias("__s")
    ).select("__s.*")
    counts = stacked.filter(F.col("v").isNotNull()).groupBy("column_name").agg(F.count_distinct("v").alias("n_distinct"))
    skeleton = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, __pos int")
    out = skeleton.join(counts, "column_name", "left").select(
        "column_name", "__pos", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )
    return out.withColumn(
        "kept", (F.col("n_distinct") <= max_levels) | F.col("column_name").isin(*keep) if keep else (F.col("n_distinct") <= max_levels)
    ).orderBy("__pos").drop("__pos")


def _list_param(name: str, doc: str, conv=TypeConverters.toListString) -> Param:
    return Param(Params._dummy(), name, doc, conv)


class PopulationStandardScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population standard deviation per column, learned on the
    fit rows' non-NULL values; a constant column is divided by 1; NULL stays
    NULL; outputs are doubles written over the inputs."""

    inputCols = _list_param("inputCols", "numeric columns")

    @keyword_only
    def __init__(self, inputCols=()):
        super().__init__()
        self._setDefault(inputCols=[])
        kwargs = dict(self._input_kwargs)
        if "inputCols" in kwargs:
            kwargs["inputCols"] = list(kwargs["inputCols"])
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "PopulationStandardScalerModel":
        cols = self.getOrDefault(self.inputCols)
        if not cols:
            return PopulationStandardScalerModel(inputCols=[], means=[], scales=[])
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(f"`{c}`").cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        scales = []
        for i in range(len(cols)):
            s = row[f"s{i}"]
            scales.append(1.0 if (s is None or s == 0) else float(s))
        return PopulationStandardScalerModel(inputCols=cols, means=means, scales=scales)


class PopulationStandardScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = _list_param("inputCols", "numeric columns")
    means = _list_param("means", "learned means", TypeConverters.toListFloat)
    scales = _list_param("scales", "learned scales", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=(), means=(), scales=()):
        super().__init__()
        self._setDefault(inputCols=[], means=[], scales=[])
        self._set(**{k: list(v) for k, v in self._input_kwargs.items()})

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        m, s = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return df.withColumns(
            {c: (F.col(f"`{c}`").cast("double") - F.lit(m[i])) / F.lit(s[i]) for i, c in enumerate(cols) if c in df.columns}
        ) if cols else df


class StatisticImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL cells with a statistic of the fit rows' non-NULL values:
    ``median`` (exact, with interpolation), ``approx_median`` (bounded rank
    error), ``mode`` (most frequent, smallest value on ties) or ``constant``.
    ``castDouble`` turns numeric outputs into doubles."""

    inputCols = _list_param("inputCols", "columns to fill")
    strategy = Param(Params._dummy(), "strategy", "median, approx_median, mode or constant", TypeConverters.toString)
    accuracy = Param(Params._dummy(), "accuracy", "sketch accuracy of approx_median", TypeConverters.toInt)
    castDouble = Param(Params._dummy(), "castDouble", "cast outputs to double", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=(), strategy="median", accuracy=10000, castDouble=False):
        super().__init__()
        self._setDefault(inputCols=[], strategy="median", accuracy=10000, castDouble=False)
        kwargs = dict(self._input_kwargs)
        if "inputCols" in kwargs:
            kwargs["inputCols"] = list(kwargs["inputCols"])
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "StatisticImputerModel":
        cols = self.getOrDefault(self.inputCols)
        strategy = self.getOrDefault(self.strategy)
        values: list[str | None] = []
        if strategy == "mode":
            modes = group_modes(df, cols).first() if cols else None
            values = [None if modes is None or modes[c] is None else str(modes[c]) for c in cols]
        elif strategy == "median":
            stacked = df.select(
                F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("double").alias("v")) for c in cols])).alias("s")
            ).select("s.c", "s.v")
            got = {r["c"]: r["q_0"] for r in exact_quantiles(stacked, "v", [0.5], ["c"]).collect()}
            values = [None if got.get(c) is None else repr(float(got[c])) for c in cols]
        elif strategy == "approx_median":
            acc = self.getOrDefault(self.accuracy)
            row = df.agg(*[F.percentile_approx(F.col(f"`{c}`").cast("double"), 0.5, acc).alias(f"q{i}") for i, c in enumerate(cols)]).first()
            values = [None if row[f"q{i}"] is None else repr(float(row[f"q{i}"])) for i in range(len(cols))]
        else:
            raise ValueError(f"unknown strategy {strategy}")
        return StatisticImputerModel(inputCols=cols, values=[v if v is not None else "" for v in values],
                                     present=[v is not None for v in values],
                                     castDouble=self.getOrDefault(self.castDouble))


class StatisticImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = _list_param("inputCols", "columns to fill")
    values = _list_param("values", "fill values as text")
    present = _list_param("present", "whether a fill value exists", TypeConverters.toList)
    castDouble = Param(Params._dummy(), "castDouble", "cast outputs to double", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=(), values=(), present=(), castDouble=False):
        super().__init__()
        self._setDefault(inputCols=[], values=[], present=[], castDouble=False)
        kwargs = dict(self._input_kwargs)
        for k in ("inputCols", "values", "present"):
            if k in kwargs:
                kwargs[k] = list(kwargs[k])
        self._set(**kwargs)

    def fill_values(self) -> dict[str, str | None]:
        cols = self.getOrDefault(self.inputCols)
        vals, pres = self.getOrDefault(self.values), self.getOrDefault(self.present)
        return {c: (vals[i] if pres[i] else None) for i, c in enumerate(cols)}

    def _transform(self, df: DataFrame) -> DataFrame:
        cast_double = self.getOrDefault(self.castDouble)
        out: dict[str, Column] = {}
        for c, v in self.fill_values().items():
            if c not in df.columns:
                continue
            dt = df.schema[c].dataType
            target = T.DoubleType() if (cast_double and isinstance(dt, T.NumericType)) else dt
            col = F.col(f"`{c}`").cast(target)
            out[c] = col if v is None else F.coalesce(col, F.lit(v).cast(target))
        return df.withColumns(out) if out else df


class OrdinalEncoder(Estimator):
    """Codes 0, 1, ... of each column's values in text order; values not seen
    in the fit and missing ones get -1. The codes are plain numbers, without
    the metadata that would make trees treat them as unordered."""

    inputCols = _list_param("inputCols", "columns to code")
    outputCols = _list_param("outputCols", "columns of the codes")

    @keyword_only
    def __init__(self, inputCols=(), outputCols=()):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCols=list(outputCols))

    def _fit(self, df: DataFrame) -> PipelineModel:
        outputs = self.getOrDefault(self.outputCols)
        places = [f"{c}__place" for c in outputs]
        indexer = StringIndexer(
            inputCols=self.getOrDefault(self.inputCols), outputCols=places, stringOrderType="alphabetAsc", handleInvalid="keep"
        ).fit(df)
        codes = ", ".join(
            f"IF(`{place}` < {len(labels)}, `{place}`, -1D) AS `{out}`"
            for place, out, labels in zip(places, outputs, indexer.labelsArray)
        )
        return PipelineModel([indexer, SQLTransformer(statement=f"SELECT *, {codes} FROM __THIS__")])


def constant_fill(df: DataFrame, number: float = -1, text: str = "n/a", exclude: Sequence[str] = ()) -> DataFrame:
    """NULL (and NaN) numeric cells become ``number`` and text cells ``text``,
    except in the excluded columns; types are kept."""
    skip = set(exclude)
    out = {}
    for f in df.schema.fields:
        if f.name in skip:
            continue
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out[f.name] = F.coalesce(F.nanvl(col, F.lit(None).cast(f.dataType)), F.lit(number).cast(f.dataType))
        elif isinstance(f.dataType, T.NumericType):
            out[f.name] = F.coalesce(col, F.lit(number).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = F.coalesce(col, F.lit(text))
    return df.withColumns(out) if out else df


def learned_vocabulary(df: DataFrame, cols: Sequence[str], include_null: bool = False) -> DataFrame:
    """Long table (column_name, value) of the distinct values of each column,
    NULL included when asked. Bounded by the vocabularies' sizes."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])).alias("__s")
    ).select("__s.*")
    if not include_null:
        stacked = stacked.filter(F.col("value").isNotNull())
    return stacked.distinct()


def long_indicators(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """One row per input row and column whose value is in ``vocabulary``
    (NULL matching a NULL entry): the indicator that is 1, in long form."""
    stacked = df.select(
        *id_cols,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("string").alias("category")) for c in cols])).alias("__s"),
    ).select(*id_cols, "__s.*")
    vocab = vocabulary.select(F.col("column_name").alias("__f"), F.col("value").alias("__v"))
    # Vocabularies are bounded by the kept columns' level caps: broadcast.
    cond = (stacked["feature"] == vocab["__f"]) & stacked["category"].eqNullSafe(vocab["__v"])
    return stacked.join(F.broadcast(vocab), cond, "left_semi")


def ordinal_indexer(cols: Sequence[str], suffix: str = "__idx"):
    """A StringIndexer over ``cols`` in sorted-vocabulary order. Unseen and
    NULL values share the extra last index; lookups are hash-based, so the
    cost per row does not grow with the vocabulary."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}{suffix}" for c in cols],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )


def ordinal_codes_from_index(df: DataFrame, cols: Sequence[str], sizes: Sequence[int], suffix: str = "__idx") -> DataFrame:
    """Turn indexer outputs into codes where the unseen/NULL slot is -1."""
    out = {}
    for c, n in zip(cols, sizes):
        idx = F.col(f"{c}{suffix}")
        out[c] = F.when(idx >= F.lit(n), F.lit(-1)).otherwise(idx).cast("bigint")
    return df.withColumns(out).drop(*[f"{c}{suffix}" for c in cols])
