"""Rule-based imputation stages (pyspark.ml Transformers and Estimators).

Rules are data: a cohort predicate and an ordered list of (column, value)
pairs written as Spark SQL expressions, so a stage can be saved, loaded and
reused on batch and streaming DataFrames alike. Every rule changes only NULL
cells of rows inside its cohort.

Rules that read a column filled in the same stage (``N3`` from the filled
``job_desc``, ``Work_condition`` from filled hours) are placed in a later
*level*; each level is one ``withColumns`` projection, so the plan stays flat.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.codes import decimal_text
from cohortlab.functions.fills import fill_where

NOT_APPLICABLE = "not_applicable"


def _filler_for(dtype: T.DataType, text: str = NOT_APPLICABLE) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(text)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


class NotApplicableImputer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Marks structural gaps: job columns of people who do not work and
    former-job and pension columns of people who are not retired get
    ``not_applicable`` (text) or 0 (numbers).

    Non-retired rows have an activity other than the retired code, NULL
    included; non-employed rows have the unemployed code or any inactive code
    (NULL is not). Without the activity column the stage changes nothing."""

    activityCol = Param(Params._dummy(), "activityCol", "activity code column", TypeConverters.toString)
    retiredSuffix = Param(Params._dummy(), "retiredSuffix", "suffix of former-job columns", TypeConverters.toString)
    jobSuffix = Param(Params._dummy(), "jobSuffix", "suffix of current-job columns", TypeConverters.toString)
    pensionPatterns = Param(Params._dummy(), "pensionPatterns", "name parts of pension columns", TypeConverters.toListString)
    retiredCode = Param(Params._dummy(), "retiredCode", "activity code of retirees", TypeConverters.toString)
    unemployedCode = Param(Params._dummy(), "unemployedCode", "activity code of the unemployed", TypeConverters.toString)
    inactivePrefix = Param(Params._dummy(), "inactivePrefix", "activity prefix of inactive people", TypeConverters.toString)

    @keyword_only
    def __init__(
        self,
        activityCol="activity_type",
        retiredSuffix="_retired",
        jobSuffix="_current",
        pensionPatterns=("RETIREMENT_INCOME", "pension"),
        retiredCode="type2_1",
        unemployedCode="type1_2",
        inactivePrefix="type2_",
    ):
        super().__init__()
        self._setDefault(
            activityCol="activity_type",
            retiredSuffix="_retired",
            jobSuffix="_current",
            pensionPatterns=["RETIREMENT_INCOME", "pension"],
            retiredCode="type2_1",
            unemployedCode="type1_2",
            inactivePrefix="type2_",
        )
        kwargs = dict(self._input_kwargs)
        if "pensionPatterns" in kwargs:
            kwargs["pensionPatterns"] = list(kwargs["pensionPatterns"])
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        act_name = self.getOrDefault(self.activityCol)
        if act_name not in df.columns:
            return df
        act = F.col(act_name)
        non_retired = ~act.eqNullSafe(F.lit(self.getOrDefault(self.retiredCode)))
        non_employed = (act == F.lit(self.getOrDefault(self.unemployedCode))) | act.startswith(
            self.getOrDefault(self.inactivePrefix)
        )
        rs, js = self.getOrDefault(self.retiredSuffix), self.getOrDefault(self.jobSuffix)
        patterns = self.getOrDefault(self.pensionPatterns)
        fills: dict[str, Column] = {}
        for f in df.schema.fields:
            is_pension = any(p in f.name for p in patterns)
            if f.name.endswith(rs) or is_pension:
                fills[f.name] = fill_where(non_retired, f.name, _filler_for(f.dataType))
            elif f.name.endswith(js):
                fills[f.name] = fill_where(non_employed, f.name, _filler_for(f.dataType))
        return df.withColumns(fills) if fills else df


class AbsentMembershipImputer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns membership code columns into text and marks people without a
    membership as ``not_applicable``; applies to every row."""

    inputCols = Param(Params._dummy(), "inputCols", "membership code columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=("Sports", "Categorie")):
        super().__init__()
        self._setDefault(inputCols=["Sports", "Categorie"])
        kwargs = dict(self._input_kwargs)
        if "inputCols" in kwargs:
            kwargs["inputCols"] = list(kwargs["inputCols"])
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = [c for c in self.getOrDefault(self.inputCols) if c in df.columns]
        return df.withColumns(
            {c: F.coalesce(decimal_text(c, df.schema[c].dataType), F.lit(NOT_APPLICABLE)) for c in cols}
        ) if cols else df


class RareCategoryBucketer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the ``topK`` most frequent non-NULL values of a code column
    (ties: smaller value first) and keeps them plus protected codes; every
    other value becomes ``otherLabel`` while NULL stays NULL. ``textCols`` are
    cast to text on the way."""

    inputCol = Param(Params._dummy(), "inputCol", "code column", TypeConverters.toString)
    topK = Param(Params._dummy(), "topK", "number of frequent codes kept", TypeConverters.toInt)
    protected = Param(Params._dummy(), "protected", "codes always kept", TypeConverters.toListString)
    otherLabel = Param(Params._dummy(), "otherLabel", "label of folded codes", TypeConverters.toString)
    textCols = Param(Params._dummy(), "textCols", "columns cast to text", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol="AAV2020", topK=100, protected=(), otherLabel="101", textCols=()):
        super().__init__()
        self._setDefault(inputCol="AAV2020", topK=100, protected=[], otherLabel="101", textCols=[])
        kwargs = dict(self._input_kwargs)
        for k in ("protected", "textCols"):
            if k in kwargs:
                kwargs[k] = list(kwargs[k])
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "RareCategoryBucketerModel":
        c = self.getOrDefault(self.inputCol)
        k = self.getOrDefault(self.topK)
        # Top-k over a grouped count: partial aggregation, then a bounded
        # TakeOrderedAndProject; only k values reach the driver.
        top = (
            df.filter(F.col(c).isNotNull())
            .groupBy(c)
            .count()
            .orderBy(F.desc("count"), F.asc(c))
            .limit(k)
            .collect()
        )
        kept = sorted({r[c] for r in top} | set(self.getOrDefault(self.protected)))
        return RareCategoryBucketerModel(
            inputCol=c,
            kept=kept,
            otherLabel=self.getOrDefault(self.otherLabel),
            textCols=self.getOrDefault(self.textCols),
        )


class RareCategoryBucketerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCol = Param(Params._dummy(), "inputCol", "code column", TypeConverters.toString)
    kept = Param(Params._dummy(), "kept", "codes kept as they are", TypeConverters.toListString)
    otherLabel = Param(Params._dummy(), "otherLabel", "label of folded codes", TypeConverters.toString)
    textCols = Param(Params._dummy(), "textCols", "columns cast to text", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol="AAV2020", kept=(), otherLabel="101", textCols=()):
        super().__init__()
        self._setDefault(inputCol="AAV2020", kept=[], otherLabel="101", textCols=[])
        kwargs = dict(self._input_kwargs)
        for k in ("kept", "textCols"):
            if k in kwargs:
                kwargs[k] = list(kwargs[k])
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        c = self.getOrDefault(self.inputCol)
        kept = self.getOrDefault(self.kept)
        col = F.col(c)
        out = {
            c: F.when(col.isNull() | col.isin(*kept), col).otherwise(F.lit(self.getOrDefault(self.otherLabel)))
        }
        for t in self.getOrDefault(self.textCols):
            if t in df.columns:
                out[t] = decimal_text(t, df.schema[t].dataType)
        return df.withColumns(out)


class CohortRuleImputer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL cells of rows in a cohort from rules written in Spark SQL.

    ``cohort`` is a SQL predicate; ``levels`` is a JSON list of levels, each a
    list of ``[column, sql_value]`` pairs. Columns absent from the input are
    skipped. Filling twice changes nothing."""

    cohort = Param(Params._dummy(), "cohort", "SQL predicate of the cohort", TypeConverters.toString)
    levels = Param(Params._dummy(), "levels", "JSON list of rule levels", TypeConverters.toString)

    @keyword_only
    def __init__(self, cohort="true", levels="[]"):
        super().__init__()
        self._setDefault(cohort="true", levels="[]")
        self._set(**self._input_kwargs)

    @staticmethod
    def encode_levels(levels: Sequence[Sequence[tuple[str, str]]]) -> str:
        return json.dumps([[list(pair) for pair in level] for level in levels])

    def rule_levels(self) -> list[list[tuple[str, str]]]:
        return [[(c, v) for c, v in level] for level in json.loads(self.getOrDefault(self.levels))]

    def _transform(self, df: DataFrame) -> DataFrame:
        cohort = F.expr(self.getOrDefault(self.cohort))
        for level in self.rule_levels():
            fills = {
                c: fill_where(cohort, c, F.expr(v).cast(df.schema[c].dataType))
                for c, v in level
                if c in df.columns
            }
            if fills:
                df = df.withColumns(fills)
        return df
