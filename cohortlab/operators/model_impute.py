"""Model-based imputation: learn a column from a donor cohort, predict the
gaps of a recipient cohort.

For each target column, a tree ensemble (MLlib random forest, regression or
classification) is trained on donors whose cell is observed, when there are
more than ``minDonors`` of them; otherwise the gap stays and the following
rule stages still run. Predictors are encoded once per stage: text codes get
their position in a vocabulary learned at fit time (hash lookups, unseen and
NULL sharing one extra index) and numbers are filled with learned medians, so
a code means the same thing at fit and at scoring time.

Predictions only replace NULL cells of recipient rows; every other cell
passes unchanged. The fitted stage saves and loads with its nested models.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cohortlab.functions.codes import department_code

# Rows per partition of a fit; the models of all targets are fitted side by side.
PARTITION_ROWS = 5_000
LARGE_PARTITION_ROWS = 100_000
# Above this many partitions a fit gets larger ones instead of more.
FEW_PARTITIONS = 32


def fit_partitions(rows: int, small: int = PARTITION_ROWS, large: int = LARGE_PARTITION_ROWS) -> int:
    """Partitions for a fit: of ``small`` rows while they are few, of up to
    ``large`` rows beyond. Trees are fitted in many short stages, and the driver
    schedules each of their tasks and keeps a record of it."""
    return max(1, min(-(-rows // small), max(FEW_PARTITIONS, -(-rows // large))))


REGRESSION = "regression"
CLASSIFICATION = "classification"

_IDX = "__mi_idx_"
_NUM = "__mi_num_"
_ORD = "__mi_ord_"
_VEC = "__mi_features"


def _list(name: str, doc: str, conv=TypeConverters.toListString) -> Param:
    return Param(Params._dummy(), name, doc, conv)


class _ModelImputerParams(Params):
    targetCols = _list("targetCols", "columns to fill")
    targetKinds = _list("targetKinds", "regression or classification per target")
    donorCohort = Param(Params._dummy(), "donorCohort", "SQL predicate of donors", TypeConverters.toString)
    recipientCohort = Param(Params._dummy(), "recipientCohort", "SQL predicate of recipients", TypeConverters.toString)
    numericPredictors = _list("numericPredictors", "numeric predictor columns")
    categoricalPredictors = _list("categoricalPredictors", "text predictor columns")
    departmentFrom = Param(Params._dummy(), "departmentFrom", "commune column a department predictor is derived from ('' for none)", TypeConverters.toString)
    minDonors = Param(Params._dummy(), "minDonors", "a model needs more donors than this", TypeConverters.toInt)
    numTrees = Param(Params._dummy(), "numTrees", "trees per forest", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "tree depth", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "histogram bins per feature", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)

    def _defaults(self) -> None:
        self._setDefault(
            targetCols=[],
            targetKinds=[],
            donorCohort="true",
            recipientCohort="true",
            numericPredictors=[],
            categoricalPredictors=[],
            departmentFrom="Insee_code",
            minDonors=100,
            numTrees=20,
            maxDepth=8,
            maxBins=64,
            seed=42,
        )

    def _apply_kwargs(self, kwargs: dict) -> None:
        kw = dict(kwargs)
        for k in ("targetCols", "targetKinds", "numericPredictors", "categoricalPredictors"):
            if k in kw:
                kw[k] = list(kw[k])
        self._set(**kw)

    def _with_department(self, df: DataFrame) -> tuple[DataFrame, bool]:
        src = self.getOrDefault(self.departmentFrom)
        wants = "department" in self.getOrDefault(self.categoricalPredictors)
        if wants and src and "department" not in df.columns and src in df.columns:
            return df.withColumn("department", department_code(src)), True
        return df, False


class ModelImputer(Estimator, _ModelImputerParams, MLReadable, MLWritable):
    """Estimator of a ``ModelImputerModel``; see the module docstring."""

    @keyword_only
    def __init__(
        self,
        targetCols=(),
        targetKinds=(),
        donorCohort="true",
        recipientCohort="true",
        numericPredictors=(),
        categoricalPredictors=(),
        departmentFrom="Insee_code",
        minDonors=100,
        numTrees=10,
        maxDepth=8,
        maxBins=64,
        seed=42,
    ):
        super().__init__()
        self._defaults()
        self._apply_kwargs(self._input_kwargs)

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)

    def _encoder(self, df: DataFrame) -> Pipeline:
        cats = [c for c in self.getOrDefault(self.categoricalPredictors) if c in df.columns]
        nums = [c for c in self.getOrDefault(self.numericPredictors) if c in df.columns]
        stages = []
        inputs = []
        if cats:
            stages.append(
                StringIndexer(
                    inputCols=cats,
                    outputCols=[_IDX + c for c in cats],
                    stringOrderType="alphabetAsc",
                    handleInvalid="keep",
                )
            )
            # Codes enter the trees as ordered numbers: the arithmetic drops
            # the nominal metadata, so a commune code with thousands of levels
            # does not need thousands of bins.
            ordered = ", ".join(f"`{_IDX}{c}` + 0.0 AS `{_ORD}{c}`" for c in cats)
            stages.append(SQLTransformer(statement=f"SELECT *, {ordered} FROM __THIS__"))
            inputs += [_ORD + c for c in cats]
        if nums:
            stages.append(Imputer(inputCols=nums, outputCols=[_NUM + c for c in nums], strategy="median"))
            inputs += [_NUM + c for c in nums]
        stages.append(VectorAssembler(inputCols=inputs, outputCol=_VEC, handleInvalid="keep"))
        return Pipeline(stages=stages)

    def _fit(self, df: DataFrame) -> "ModelImputerModel":
        prepared, _ = self._with_department(df)
        cats = [c for c in self.getOrDefault(self.categoricalPredictors) if c in prepared.columns]
        nums = [c for c in self.getOrDefault(self.numericPredictors) if c in prepared.columns]
        targets = [t for t in self.getOrDefault(self.targetCols) if t in prepared.columns]
        kinds = dict(zip(self.getOrDefault(self.targetCols), self.getOrDefault(self.targetKinds)))
        donor = F.expr(self.getOrDefault(self.donorCohort))
        if not (cats or nums) or not targets:
            return ModelImputerModel._empty(self, targets, kinds)
        # Only predictors, targets and the donor flag are kept for the fit;
        # the narrow frame is reused by every model of this stage.
        # Spread over the cluster by rows: forests make many passes over the donors.
        parts = fit_partitions(df.count())
        narrow = (
            prepared.select(*cats, *nums, *targets, F.coalesce(donor, F.lit(False)).alias("__donor"))
            .repartition(parts)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            encoder = self._encoder(narrow).fit(narrow)
            encoded = encoder.transform(narrow.filter("__donor"))
            counts_row = encoded.agg(*[F.count(F.col(t)).alias(f"n{i}") for i, t in enumerate(targets)]).first()
            counts = [int(counts_row[f"n{i}"]) for i in range(len(targets))]
            common = dict(
                featuresCol=_VEC,
                numTrees=self.getOrDefault(self.numTrees),
                maxDepth=self.getOrDefault(self.maxDepth),
                maxBins=self.getOrDefault(self.maxBins),
                seed=self.getOrDefault(self.seed),
                featureSubsetStrategy="all" if len(cats) + len(nums) <= 8 else "onethird",
            )

            def fit_target(i: int) -> tuple[Model | None, list[str]]:
                t = targets[i]
                if counts[i] <= self.getOrDefault(self.minDonors):
                    return None, []
                train = encoded.filter(F.col(t).isNotNull())
                if kinds.get(t, REGRESSION) == CLASSIFICATION:
                    indexer = StringIndexer(inputCol=t, outputCol="__mi_label", stringOrderType="alphabetAsc").fit(train)
                    return RandomForestClassifier(labelCol="__mi_label", **common).fit(indexer.transform(train)), list(indexer.labels)
                return RandomForestRegressor(labelCol=t, **common).fit(train.withColumn(t, F.col(t).cast("double"))), []

            # The targets' models are independent and run as concurrent jobs.
            with ThreadPoolExecutor(max_workers=len(targets)) as pool:
                models, labels = map(list, zip(*pool.map(fit_target, range(len(targets)))))
        finally:
            narrow.unpersist()
        return ModelImputerModel._build(self, encoder, targets, kinds, counts, models, labels)


class ModelImputerModel(Model, _ModelImputerParams, MLReadable, MLWritable):
    """Fitted model imputer: the predictor encoder and one forest per target
    that had enough donors."""

    donorCounts = _list("donorCounts", "donors with an observed cell per target", TypeConverters.toListInt)
    modelRan = _list("modelRan", "whether a model was trained per target", TypeConverters.toList)
    classLabels = Param(Params._dummy(), "classLabels", "JSON list of class labels per target", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._defaults()
        self._setDefault(donorCounts=[], modelRan=[], classLabels="[]")
        self.encoder: PipelineModel | None = None
        self.models: list = []

    @classmethod
    def _empty(cls, est: ModelImputer, targets, kinds) -> "ModelImputerModel":
        m = cls()
        est._copyValues(m)
        m._set(targetCols=targets, targetKinds=[kinds.get(t, REGRESSION) for t in targets])
        m._set(donorCounts=[0] * len(targets), modelRan=[False] * len(targets), classLabels=json.dumps([[] for _ in targets]))
        m.models = [None] * len(targets)
        return m

    @classmethod
    def _build(cls, est, encoder, targets, kinds, counts, models, labels) -> "ModelImputerModel":
        m = cls()
        est._copyValues(m)
        m._set(targetCols=targets, targetKinds=[kinds.get(t, REGRESSION) for t in targets])
        m._set(donorCounts=counts, modelRan=[x is not None for x in models], classLabels=json.dumps(labels))
        m.encoder = encoder
        m.models = models
        return m

    def report(self) -> list[tuple[str, int, bool]]:
        """(target, donors with an observed cell, whether a model ran)."""
        return list(zip(self.getOrDefault(self.targetCols), self.getOrDefault(self.donorCounts), self.getOrDefault(self.modelRan)))

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.encoder is None or not any(m is not None for m in self.models):
            return df
        original = df.columns
        prepared, _ = self._with_department(df)
        recipient = F.coalesce(F.expr(self.getOrDefault(self.recipientCohort)), F.lit(False))
        out = self.encoder.transform(prepared)
        labels = json.loads(self.getOrDefault(self.classLabels))
        fills = {}
        for i, (t, model) in enumerate(zip(self.getOrDefault(self.targetCols), self.models)):
            if model is None:
                continue
            pred = f"__mi_pred_{i}"
            model = model.copy()
            model.setPredictionCol(pred)
            if isinstance(model, RandomForestClassificationModel):
                model.setRawPredictionCol(f"__mi_raw_{i}")
                model.setProbabilityCol(f"__mi_prob_{i}")
                out = model.transform(out).drop(f"__mi_raw_{i}", f"__mi_prob_{i}")
                classes = F.array(*[F.lit(v) for v in labels[i]])
                value = F.element_at(classes, F.col(pred).cast("int") + 1)
            else:
                out = model.transform(out)
                value = F.col(pred)
            dtype = prepared.schema[t].dataType
            fills[t] = F.when(recipient & F.col(t).isNull(), value.cast(dtype)).otherwise(F.col(t))
        return out.withColumns(fills).select(*original)

    def write(self) -> MLWriter:
        return _ModelImputerModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelImputerModelReader(cls)


class _ModelImputerModelWriter(MLWriter):
    def __init__(self, instance: ModelImputerModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        if self.instance.encoder is not None:
            self.instance.encoder.write().overwrite().save(os.path.join(path, "encoder"))
        for i, m in enumerate(self.instance.models):
            if m is not None:
                m.write().overwrite().save(os.path.join(path, f"model_{i}"))


class _ModelImputerModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> ModelImputerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        inst = self.cls()
        DefaultParamsReader.getAndSetParams(inst, metadata)
        ran = inst.getOrDefault(inst.modelRan)
        kinds = inst.getOrDefault(inst.targetKinds)
        if any(ran):
            inst.encoder = PipelineModel.load(os.path.join(path, "encoder"))
        models = []
        for i, r in enumerate(ran):
            if not r:
                models.append(None)
            elif kinds[i] == CLASSIFICATION:
                models.append(RandomForestClassificationModel.load(os.path.join(path, f"model_{i}")))
            else:
                models.append(RandomForestRegressionModel.load(os.path.join(path, f"model_{i}")))
        inst.models = models
        return inst


def cohort_model_imputer(
    targets: Sequence[tuple[str, str]],
    donor_cohort: str,
    recipient_cohort: str,
    numeric_predictors: Sequence[str],
    categorical_predictors: Sequence[str],
    **params,
) -> ModelImputer:
    """A model imputer for (column, kind) targets between two cohorts."""
    return ModelImputer(
        targetCols=[t for t, _ in targets],
        targetKinds=[k for _, k in targets],
        donorCohort=donor_cohort,
        recipientCohort=recipient_cohort,
        numericPredictors=list(numeric_predictors),
        categoricalPredictors=list(categorical_predictors),
        **params,
    )
