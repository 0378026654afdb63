"""Model selection: cross-validation, random, grid and successive-halving
search, and learning curves.

Every fit is a distributed MLlib fit; the driver only loops over candidate
settings and keeps their scores. Folds and nested training prefixes come
from the seeded hash order of the keys, so they do not depend on
partitioning. Fits of one round are independent and run as concurrent Spark
jobs from a small thread pool.
"""

from __future__ import annotations

import itertools
import logging
import random
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cohortlab.operators import diagnostics as dg
from cohortlab.operators.sampling import fold_ids, hash_rank, ordered_prefix
from cohortlab.plans import recipes as rc
from cohortlab.sources.tables import stored_once

log = logging.getLogger("cohortlab.tuning")

# (train rows) -> Recipe
RecipeBuilder = Callable[[DataFrame], rc.Recipe]
ModelSettings = rc.BoostingSettings | rc.ForestSettings
# A drawn setting -> the model it stands for, and that model -> its recipe.
SettingsReader = Callable[[dict], ModelSettings]
ModelRecipe = Callable[[ModelSettings], RecipeBuilder]


def r2_of(model, rows: DataFrame) -> float:
    """R² of a fitted recipe on labelled rows."""
    return r2_of_scores(rc.predict(model, rows, keep=(rc.KEY, rc.LABEL)))


def r2_of_scores(scored: DataFrame) -> float:
    """R² of rows with label and prediction."""
    m = dg.regression_metrics(scored, rc.LABEL, rc.PREDICTION).first()
    return float(m["r2"]) if m and m["r2"] is not None else float("nan")


def fit_and_score(
    build: RecipeBuilder, train: DataFrame, test: DataFrame, train_score: bool = True, share: int = 1
) -> tuple[float, float]:
    """Fit on ``train``; R² on ``train`` (when asked) and on ``test``.
    ``share``: the number of fits that run side by side."""
    recipe = build(train)
    model = rc.fit(recipe, train, on_all=False, share=share)
    return (r2_of(model, train) if train_score else float("nan")), r2_of(model, test)


def with_folds(rows: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Rows with ``fold`` = hash rank mod k of their key."""
    folds = fold_ids(rows, seed=seed, folds=(k,)).withColumnRenamed(f"fold{k}", "fold")
    return rows.join(folds, on=rc.KEY)


def cross_validate(build: RecipeBuilder, rows: DataFrame, k: int = 10, seed: int = 42, parallelism: int = 2) -> list[tuple[int, int, float]]:
    """(fold, rows in fold, R² on the fold) with everything refitted on the
    other folds."""
    data = stored_once(with_folds(rows, k, seed), "folds")
    sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}

    def one(f: int):
        train = data.filter(F.col("fold") != f).drop("fold")
        test = data.filter(F.col("fold") == f).drop("fold")
        _, r2 = fit_and_score(build, train, test, train_score=False, share=parallelism)
        log.info("fold %d: r2 %.4f", f, r2)
        return f, int(sizes.get(f, 0)), r2

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, range(k)))


def held_out_scores(build: RecipeBuilder, rows: DataFrame, keep: Sequence[str] = (), k: int = 5, seed: int = 42) -> DataFrame:
    """Label, prediction and the columns ``keep`` of every row, each scored by
    a model that was fitted on the other folds."""
    data = stored_once(with_folds(rows, k, seed), "folds")

    def one(f: int) -> DataFrame:
        train = data.filter(F.col("fold") != f).drop("fold")
        model = rc.fit(build(train), train, on_all=False, share=k)
        return stored_once(rc.predict(model, data.filter(F.col("fold") == f).drop("fold"), keep=(*keep, rc.LABEL)), "scores")

    with ThreadPoolExecutor(max_workers=k) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, range(k)))


def settings_space(space: dict[str, Sequence]) -> list[dict]:
    """Every combination of a search space, in a fixed order."""
    keys = list(space)
    return [dict(zip(keys, values)) for values in itertools.product(*[space[k] for k in keys])]


def draw_settings(space: dict[str, Sequence], n: int, seed: int = 42, applied: Callable[[dict], object] | None = None) -> list[dict]:
    """``n`` distinct settings drawn without replacement (all when fewer). With
    ``applied``, the part of a setting that its model depends on, no two of
    them give the same model."""
    grid = settings_space(space)
    drawn = {}
    for setting in random.Random(seed).sample(grid, len(grid)):
        drawn.setdefault(applied(setting) if applied else len(drawn), setting)
        if len(drawn) == n:
            break
    return list(drawn.values())


def draw_evenly(space: dict[str, Sequence], n: int, seed: int = 42, applied: Callable[[dict], object] | None = None) -> list[dict]:
    """Like ``draw_settings``, but each next setting is one whose values were
    drawn least so far: few settings then cover every parameter's range."""
    left = draw_settings(space, len(settings_space(space)), seed, applied)
    used: Counter = Counter()
    drawn = []
    while left and len(drawn) < n:
        setting = min(left, key=lambda s: sum(used[item] for item in s.items()))
        left.remove(setting)
        used.update(setting.items())
        drawn.append(setting)
    return drawn


def scores_by_rounds(model, rows: DataFrame, rounds: Sequence[int]) -> list[float]:
    """R² of a boosted model's first trees, for each number of them."""
    losses = model.evaluateEachIteration(rows, "squared")
    variance = rows.agg(F.var_pop(rc.LABEL)).first()[0]
    return [1 - losses[min(n, len(losses)) - 1] / variance if variance else float("nan") for n in rounds]


def boosting(base: rc.BoostingSettings, setting: dict) -> rc.BoostingSettings:
    return replace(base, **setting)


def prepared_folds(build: RecipeBuilder, rows: DataFrame, k: int, seed: int, share: int = 1) -> list[tuple[DataFrame, DataFrame]]:
    """Per fold, the prepared features of the rows outside and inside it, held
    for many fits. Everything before the model is learned outside the fold."""
    rc.cut_lineage(rows.sparkSession)
    data = stored_once(with_folds(rows, k, seed), "folds")

    def one(f: int) -> tuple[DataFrame, DataFrame]:
        train = data.filter(F.col("fold") != f).drop("fold")
        test = data.filter(F.col("fold") == f).drop("fold")
        prepare = rc.feature_stages(build(train)).fit(train)
        parts = []
        for part in (train, test):
            features = rc.fit_rows(prepare.transform(rc.with_early_stop_flag(part)), share).persist(StorageLevel.MEMORY_AND_DISK)
            features.count()
            parts.append(features)
        return parts[0], parts[1]

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(one, range(k)))


def score_settings(
    read: SettingsReader,
    make: ModelRecipe,
    settings: Sequence[dict],
    rows: DataFrame,
    k: int,
    seed: int = 42,
    parallelism: int = 4,
) -> list[float]:
    """Mean k-fold R² of each setting on ``rows`` (fits run concurrently).

    The settings differ in the model only: features are prepared once per
    fold. Boosting settings that differ in the number of rounds alone share
    one fit, since fewer rounds give the first trees of a longer run."""
    models = [read(s) for s in settings]
    fits: dict[object, list[int]] = {}
    for i, model in enumerate(models):
        fits.setdefault(astuple(replace(model, max_iter=0)) if isinstance(model, rc.BoostingSettings) else i, []).append(i)
    folds = prepared_folds(make(models[0]), rows, k, seed, min(parallelism, k * len(fits)))

    def one(args) -> dict[int, float]:
        members, f = args
        train, test = folds[f]
        longest = max(members, key=lambda i: getattr(models[i], "max_iter", 0))
        fitted = models[longest].estimator().fit(train)
        if len(members) == 1:
            return {longest: r2_of_scores(fitted.transform(test))}
        return dict(zip(members, scores_by_rounds(fitted, test, [models[i].max_iter for i in members])))

    try:
        jobs = [(members, f) for members in fits.values() for f in range(k)]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(one, jobs))
    finally:
        for part in itertools.chain.from_iterable(folds):
            part.unpersist()
    return [sum(r[i] for r in results if i in r) / k for i in range(len(settings))]


def search_random(
    read: SettingsReader,
    make: ModelRecipe,
    space: dict[str, Sequence],
    rows: DataFrame,
    n_iter: int = 8,
    k: int = 3,
    seed: int = 42,
    parallelism: int = 4,
    applied: Callable[[dict], object] | None = None,
) -> list[tuple[dict, float, bool]]:
    """Score ``n_iter`` drawn settings by k-fold R²; the best (first drawn on
    ties) is flagged."""
    settings = draw_settings(space, n_iter, seed, applied)
    scores = score_settings(read, make, settings, rows, k, seed, parallelism)
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    return [(s, sc, i == best) for i, (s, sc) in enumerate(zip(settings, scores))]


def search_grid(
    read: SettingsReader,
    make: ModelRecipe,
    space: dict[str, Sequence],
    rows: DataFrame,
    k: int = 5,
    seed: int = 42,
    parallelism: int = 4,
) -> list[tuple[dict, float, bool]]:
    """Exhaustive grid search with k-fold R²."""
    settings = settings_space(space)
    scores = score_settings(read, make, settings, rows, k, seed, parallelism)
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    return [(s, sc, i == best) for i, (s, sc) in enumerate(zip(settings, scores))]


def halving_sizes(total: int, candidates: int, factor: int) -> list[int]:
    """Rows of each halving round: all in the last one, and 1/factor of the
    next round's in every earlier one."""
    sizes = [total]
    while (candidates := -(-candidates // factor)) > 1:
        sizes.insert(0, -(-sizes[0] // factor))
    return sizes


def search_halving(
    read: SettingsReader,
    make: ModelRecipe,
    space: dict[str, Sequence],
    rows: DataFrame,
    n_candidates: int = 6,
    factor: int = 2,
    k: int = 3,
    seed: int = 42,
    parallelism: int = 4,
    applied: Callable[[dict], object] | None = None,
    rounds: str | None = None,
) -> list[dict]:
    """Successive halving over training rows: score the candidates by k-fold
    R² on a nested prefix of the rows, keep the best 1/factor, grow the prefix
    by ``factor`` and repeat. The last round, which leaves one candidate, uses
    all rows. ``rounds`` names a parameter whose values share a fit: settings are
    drawn without it and each is a candidate with every value. Returns the
    trial table (setting, round, rows, score, kept)."""
    ranked = hash_rank(rows, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    total = ranked.count()
    together = space.get(rounds, [None])
    drawn = draw_evenly({name: v for name, v in space.items() if name != rounds}, -(-n_candidates // len(together)), seed, applied)
    candidates = [{rounds: value, **setting} if rounds else setting for setting in drawn for value in together]
    trials = []
    alive = list(range(len(candidates)))
    try:
        for round_no, size in enumerate(halving_sizes(total, len(candidates), factor)):
            keys = ranked.filter(F.col("rank") < size).select(rc.KEY)
            subset = rows if size == total else rows.join(keys, rc.KEY, "left_semi")
            scores = score_settings(read, make, [candidates[i] for i in alive], subset, k, seed, parallelism)
            order = sorted(range(len(alive)), key=lambda j: (-scores[j], j))
            keep_n = max(1, -(-len(alive) // factor))
            for rank_pos, j in enumerate(order):
                trials.append(
                    {"round": round_no, "rows": int(size), "setting": candidates[alive[j]], "score": scores[j],
                     "kept": rank_pos < keep_n}
                )
            log.info("halving round %d on %d rows: best %.4f", round_no, size, scores[order[0]])
            alive = [alive[j] for j in order[:keep_n]]
    finally:
        ranked.unpersist()
    return trials


def learning_curve(
    build: RecipeBuilder,
    rows: DataFrame,
    fractions: Sequence[float] = (0.1, 0.325, 0.55, 0.775, 1.0),
    k: int = 5,
    fold_seed: int = 42,
    order_seed: int = 7,
    parallelism: int = 4,
) -> list[tuple[float, float, float]]:
    """(fraction, mean train R², mean held-out R²) over k folds, training on
    the first floor(fraction x m) out-of-fold rows in hash order."""
    data = stored_once(with_folds(rows, k, fold_seed), "folds")

    def one(args):
        frac, f = args
        outside = data.filter(F.col("fold") != f).drop("fold")
        test = data.filter(F.col("fold") == f).drop("fold")
        train = ordered_prefix(outside, frac, seed=order_seed)
        tr, te = fit_and_score(build, train, test, share=parallelism)
        return frac, tr, te

    jobs = [(fr, f) for fr in fractions for f in range(k)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, jobs))
    out = []
    for fr in fractions:
        tr = [a for f, a, _ in results if f == fr]
        te = [b for f, _, b in results if f == fr]
        out.append((float(fr), sum(tr) / len(tr), sum(te) / len(te)))
    return out
