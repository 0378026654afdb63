"""Model recipes: pipelines of domain stages, encoders and a tree ensemble.

A recipe is built from the rows it will be fitted on: the categorical columns
it codes are those with at most ``MAX_LEVELS`` distinct values on those rows,
so cross-validation folds rebuild and refit everything that learns. Every
stage is a standard MLlib stage or one of this package's saveable stages, so
a fitted recipe is one ``PipelineModel`` that saves and loads as a whole and
also scores streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from cohortlab.functions.hashing import seeded_uniform
from cohortlab.operators import features as ft
from cohortlab.operators import presets
from cohortlab.operators.model_impute import fit_partitions
from cohortlab.operators.rules import AbsentMembershipImputer, NotApplicableImputer, RareCategoryBucketer
from cohortlab.sources.tables import job_dir, stored_once

KEY = "primary_key"
LABEL = "target"
FEATURES = "features"
PREDICTION = "prediction"
MAX_LEVELS = 150
MISSING_NUMBER = -999.0
MISSING_LEVEL = "<missing>"
EARLY_STOP_SEED = 17
# Boosting stops at a round that lowers the held-out error by a smaller share.
STOP_GAIN = 1e-3


@dataclass
class BoostingSettings:
    """Boosted-tree settings in the vocabulary of the search spaces.

    ``max_leaves`` and ``max_depth`` both bound the tree size; MLlib grows
    depth-bounded trees, so the depth used is the smaller of ``max_depth``
    and the largest one that cannot exceed ``max_leaves``. ``l2`` has no MLlib
    counterpart: it is recorded and not applied. ``early_stop`` holds out a
    seeded tenth of the fit rows to find the number of rounds."""

    max_iter: int = 300
    learning_rate: float = 0.05
    max_leaves: int | None = 15
    max_depth: int | None = None
    min_samples_leaf: int = 5
    l2: float = 0.0
    early_stop: bool = True
    max_bins: int = 64
    seed: int = 42
    # Rounds between reliable checkpoints of the running predictions (when
    # the session has a checkpoint folder): bounds the lineage of long runs.
    checkpoint_interval: int = 50

    def depth(self) -> int:
        d = []
        if self.max_leaves:
            d.append(max(1, self.max_leaves.bit_length() - 1))
        if self.max_depth:
            d.append(self.max_depth)
        return min(d) if d else 5

    def applied(self) -> tuple:
        """What a fit depends on: settings that agree in it give one model."""
        return self.max_iter, self.learning_rate, self.depth(), self.min_samples_leaf

    def estimator(self, features: str = FEATURES) -> GBTRegressor:
        est = GBTRegressor(
            featuresCol=features,
            labelCol=LABEL,
            predictionCol=PREDICTION,
            maxIter=self.max_iter,
            stepSize=self.learning_rate,
            maxDepth=min(self.depth(), 30),
            minInstancesPerNode=self.min_samples_leaf,
            maxBins=self.max_bins,
            seed=self.seed,
            lossType="squared",
            checkpointInterval=self.checkpoint_interval,
        )
        if self.early_stop:
            est.setValidationIndicatorCol("__early_stop")
            est._set(validationTol=STOP_GAIN)
        return est


@dataclass
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 20
    min_samples_leaf: int = 5
    feature_subset: str = "onethird"
    max_bins: int = 64
    seed: int = 42
    memory_mb: int = 1024

    def estimator(self, features: str = FEATURES) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=features,
            labelCol=LABEL,
            predictionCol=PREDICTION,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_samples_leaf,
            featureSubsetStrategy=self.feature_subset,
            maxBins=self.max_bins,
            seed=self.seed,
            maxMemoryInMB=self.memory_mb,
            cacheNodeIds=True,
        )


@dataclass
class Recipe:
    """An unfitted pipeline with the slot lineage of its feature vector."""

    pipeline: Pipeline
    numeric: list[str]
    categorical: list[str]
    one_hot: bool
    notes: dict = field(default_factory=dict)


def with_early_stop_flag(df: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Seeded, partition-independent hold-out flag for early stopping."""
    return df.withColumn("__early_stop", seeded_uniform(EARLY_STOP_SEED, KEY) < fraction)


def domain_stages() -> list:
    """Structural fills, sport membership and rare urban areas."""
    return [
        NotApplicableImputer(),
        AbsentMembershipImputer(),
        RareCategoryBucketer(
            inputCol="AAV2020", topK=presets.TOP_AREAS, protected=presets.PROTECTED_AREA_CODES,
            otherLabel=presets.RARE_AREA_LABEL, textCols=["CATEAAV2020"],
        ),
    ]


def _after_domain_types(schema: T.StructType, text_after: Sequence[str]) -> dict[str, str]:
    roles = {}
    for c, r, _ in ft.feature_roles(schema):
        if r in ("key", "label", "split", "other"):
            continue
        roles[c] = "categorical" if (r == "categorical" or c in text_after) else "numeric"
    return roles


def kept_categorical(train: DataFrame, cats: Sequence[str], always_keep=("AAV2020",)) -> list[str]:
    """Categorical columns with at most ``MAX_LEVELS`` distinct values on the
    fit rows (the bounded report of per-column counts reaches the driver)."""
    rows = ft.cardinality_filter(train, list(cats), MAX_LEVELS, always_keep).collect()
    return [r["column_name"] for r in rows if r["kept"]]


def _ordinal_stages(cats: Sequence[str]) -> tuple[list, list[str]]:
    if not cats:
        return [], []
    codes = [f"__c_{c}" for c in cats]
    return [ft.OrdinalEncoder(inputCols=list(cats), outputCols=codes)], codes


def _one_hot_stages(cats: Sequence[str], fill_level: str = MISSING_LEVEL) -> tuple[list, list[str]]:
    if not cats:
        return [], []
    filled = ", ".join(f"coalesce(CAST(`{c}` AS STRING), '{fill_level}') AS `__f_{c}`" for c in cats)
    stages = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        StringIndexer(
            inputCols=[f"__f_{c}" for c in cats], outputCols=[f"__i_{c}" for c in cats],
            stringOrderType="alphabetAsc", handleInvalid="keep",
        ),
        # The indexer's extra unseen index is the last category and is
        # dropped: unseen values get all zeros, a gap has its own indicator.
        OneHotEncoder(inputCols=[f"__i_{c}" for c in cats], outputCols=[f"__h_{c}" for c in cats], dropLast=True, handleInvalid="error"),
    ]
    return stages, [f"__h_{c}" for c in cats]


def _numeric_stages(nums: Sequence[str], fill_before: float | None = None, scale: bool = True) -> tuple[list, list[str]]:
    if not nums:
        return [], []
    fill = "" if fill_before is None else f", {fill_before}"
    copies = ", ".join(
        (f"coalesce(CAST(`{c}` AS DOUBLE){fill}) AS `__p_{c}`" if fill else f"CAST(`{c}` AS DOUBLE) AS `__p_{c}`")
        for c in nums
    )
    stages = [SQLTransformer(statement=f"SELECT *, {copies} FROM __THIS__")]
    if scale:
        stages.append(ft.PopulationStandardScaler(inputCols=[f"__p_{c}" for c in nums]))
    # Remaining gaps go to a value far outside the scaled range.
    sql = ", ".join(f"coalesce(`__p_{c}`, {MISSING_NUMBER}) AS `__n_{c}`" for c in nums)
    stages.append(SQLTransformer(statement=f"SELECT *, {sql} FROM __THIS__"))
    return stages, [f"__n_{c}" for c in nums]


def _assemble(inputs: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep")


def main_recipe(train: DataFrame, settings: BoostingSettings | None = None, cohort_imputation: bool = False, **model_params) -> Recipe:
    """Domain fills (or all nine cohort imputers), population scaling of
    numbers, ordinal codes of categories with at most 150 train values (the
    urban area always kept) and boosted trees."""
    settings = settings or BoostingSettings()
    stages = presets.cohort_stages(**model_params) if cohort_imputation else domain_stages()
    roles = _after_domain_types(train.schema, ["Sports", "Categorie", "AAV2020", "CATEAAV2020"])
    cats = kept_categorical(train, [c for c, r in roles.items() if r == "categorical"])
    nums = [c for c, r in roles.items() if r == "numeric"]
    num_stages, num_cols = _numeric_stages(nums)
    cat_stages, cat_cols = _ordinal_stages(cats)
    pipeline = Pipeline(stages=stages + num_stages + cat_stages + [_assemble(num_cols + cat_cols), settings.estimator()])
    return Recipe(pipeline, nums, cats, one_hot=False, notes={"settings": settings})


def forest_full_recipe(train: DataFrame, settings: ForestSettings | None = None) -> Recipe:
    """Domain fills, -1 and n/a for remaining gaps, scaling, one-hot codes and
    a regression forest."""
    settings = settings or ForestSettings()
    roles = _after_domain_types(train.schema, ["Sports", "Categorie", "AAV2020", "CATEAAV2020"])
    cats = kept_categorical(train, [c for c, r in roles.items() if r == "categorical"])
    nums = [c for c, r in roles.items() if r == "numeric"]
    num_stages, num_cols = _numeric_stages(nums, fill_before=-1.0)
    cat_stages, cat_cols = _one_hot_stages(cats, fill_level="n/a")
    pipeline = Pipeline(stages=domain_stages() + num_stages + cat_stages + [_assemble(num_cols + cat_cols), settings.estimator()])
    return Recipe(pipeline, nums, cats, one_hot=True, notes={"settings": settings})


def forest_baseline_recipe(train: DataFrame, settings: ForestSettings | None = None) -> Recipe:
    """Person columns only: numbers as they are, categories with at most 150
    values one-hot coded (unseen values all zero), a regression forest."""
    settings = settings or ForestSettings()
    roles = _after_domain_types(train.schema, [])
    cats = kept_categorical(train, [c for c, r in roles.items() if r == "categorical"], always_keep=())
    nums = [c for c, r in roles.items() if r == "numeric"]
    num_stages, num_cols = _numeric_stages(nums, scale=False)
    cat_stages, cat_cols = _one_hot_stages(cats)
    pipeline = Pipeline(stages=num_stages + cat_stages + [_assemble(num_cols + cat_cols), settings.estimator()])
    return Recipe(pipeline, nums, cats, one_hot=True, notes={"settings": settings})


COMPACT_NUMERIC = ["AGE_2018", "sport_member", "Earnings", "WORKING_HOURS", "RETIREMENT_AGE", "RETIREMENT_INCOME"]
COMPACT_CATEGORICAL = [
    "sex", "activity_type", "Occupation_42", "HIGHEST_DIPLOMA", "Household", "JOB_SECURITY",
    "ECONOMIC_SECTOR", "Work_condition", "Employee_count", "department",
]


def tabular_recipe(numeric: Sequence[str], categorical: Sequence[str], settings, one_hot: bool = False,
                   fills: Sequence = ()) -> Recipe:
    """Given columns: optional fill stages, numbers as they are (remaining
    gaps far outside their range), categories as ordinal or one-hot codes,
    then the model of ``settings``."""
    num_stages, num_cols = _numeric_stages(list(numeric), scale=False)
    cat_stages, cat_cols = (_one_hot_stages if one_hot else _ordinal_stages)(list(categorical))
    pipeline = Pipeline(stages=list(fills) + num_stages + cat_stages + [_assemble(num_cols + cat_cols), settings.estimator()])
    return Recipe(pipeline, list(numeric), list(categorical), one_hot=one_hot, notes={"settings": settings})


def _compact_fills() -> list:
    return [
        ft.StatisticImputer(inputCols=COMPACT_NUMERIC, strategy="median", castDouble=True),
        ft.StatisticImputer(inputCols=COMPACT_CATEGORICAL, strategy="mode"),
    ]


def compact_recipe(settings: BoostingSettings | None = None) -> Recipe:
    """Compact features: train medians for numbers, train modes for
    categories, one-hot codes and boosted trees."""
    return tabular_recipe(COMPACT_NUMERIC, COMPACT_CATEGORICAL, settings or BoostingSettings(), True, _compact_fills())


def compact_ordinal_recipe(settings) -> Recipe:
    """Compact features with median and mode fills and ordinal codes, for a
    boosted or forest model."""
    return tabular_recipe(COMPACT_NUMERIC, COMPACT_CATEGORICAL, settings, False, _compact_fills())


# Rows per partition of tree training on inputs that keep all cores busy, and on
# large ones.
FIT_PARTITION_ROWS = 10_000
LARGE_FIT_PARTITION_ROWS = 50_000


def spread(df: DataFrame, share: int = 1) -> DataFrame:
    """Deal fit rows over partitions by their number, at least one per core:
    tree training makes many passes over its input, each with one task per
    partition. ``share``: the number of fits that run side by side."""
    cores = -(-df.sparkSession.sparkContext.defaultParallelism // share)
    return df.repartition(max(cores, fit_partitions(df.count(), FIT_PARTITION_ROWS, LARGE_FIT_PARTITION_ROWS)))


def feature_stages(recipe: Recipe) -> Pipeline:
    """The recipe without its model."""
    return Pipeline(stages=recipe.pipeline.getStages()[:-1])


def fit_rows(prepared: DataFrame, share: int = 1) -> DataFrame:
    """The columns a model is fitted on, written once and dealt for tree
    training, whose many jobs each plan their input anew."""
    return spread(stored_once(prepared.select(KEY, LABEL, FEATURES, "__early_stop"), "features"), share)


def cut_lineage(spark: SparkSession) -> None:
    """Give the session a checkpoint folder if it has none: boosting stores its
    running predictions there, else every round's plan holds all earlier trees."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(job_dir(spark, "checkpoints"))


def fit_on_all(estimator, rows: DataFrame):
    """Fit a model on all rows. For boosted trees with a hold-out, a first fit
    finds the number of rounds and a second one uses every row."""
    model = estimator.fit(rows)
    if not (estimator.hasParam("validationIndicatorCol") and estimator.isSet("validationIndicatorCol")):
        return model
    whole = estimator.copy({estimator.maxIter: model.getNumTrees})
    whole.clear(whole.validationIndicatorCol)
    return whole.fit(rows)


def fit(recipe: Recipe, train: DataFrame, on_all: bool = True, share: int = 1) -> PipelineModel:
    """Fit a recipe: the feature stages, then the model on the prepared and
    held rows. Without ``on_all`` a boosted model stays the one that was fitted
    beside its hold-out: enough to score a recipe, at half the cost. ``share``:
    the number of fits that run side by side."""
    cut_lineage(train.sparkSession)
    flagged = stored_once(with_early_stop_flag(train), "labelled")
    prepare = feature_stages(recipe).fit(flagged)
    rows = fit_rows(prepare.transform(flagged), share).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimator = recipe.pipeline.getStages()[-1]
        model = fit_on_all(estimator, rows) if on_all else estimator.fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel([*prepare.stages, model])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Score rows, keeping the listed columns next to ``prediction``."""
    scored = model.transform(with_early_stop_flag(df))
    return scored.select(*keep, F.col(PREDICTION).alias(PREDICTION))


def slot_sources(model: PipelineModel, recipe: Recipe) -> list[str]:
    """Source column of every slot of the feature vector, in order."""
    out = list(recipe.numeric)
    if recipe.one_hot:
        indexer = next(s for s in model.stages if hasattr(s, "labelsArray") and any(c.startswith("__i_") for c in s.getOutputCols()))
        for c, labels in zip(recipe.categorical, indexer.labelsArray):
            out.extend([c] * len(labels))
    else:
        out.extend(recipe.categorical)
    return out
