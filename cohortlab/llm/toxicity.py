"""Toxicity of texts by a weighted grammar over clauses.

The insult lexicon is learned: word stems that labelled toxic documents use far more than others. Five small transducers
read a clause word by word and are composed into one machine: does it insult, and someone who is addressed; does it threaten,
with an intention and a target; is that negated or reported; is anyone meant. The state in which the machine ends is the kind
of the clause. A logistic model over the kinds, fitted on the same labelled rows, turns a document's matched clauses into a
score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import stored
from cohortlab.llm.words import BYTE_POWERS, BYTE_VALUES, Words, chunks, counted_by_text, mix, shingles_of, words_of

#: Bytes of a stem: the first so many of a word.
STEM_BYTES = (4, 5, 6, 7, 8, 10, 12)
#: Labelled rows that the lexicon and the model are fitted on, at most, and stems in the lexicon.
SAMPLE_ROWS, LEXICON_STEMS = 20_000, 4_000
#: Words of the fixed classes in English, French, German and Spanish.
NEGATIONS = "not no never isn't aren't don't ne pas jamais nicht kein keine nie nunca jamás".split()
REPORTS = "said says wrote writes called quoted claimed dit écrit sagte schrieb dijo escribió".split()
TARGETS = "you your you're u they he she vous tu ton toi du dich ihr euch dein tú usted ustedes".split()
INTENTS = "will gonna going i'll we'll werde werden wir vais allons voy vamos".split()
#: Stems of harm that a threat announces; their lengths in bytes are stem lengths.
HARMS = "kill murder strangle destroy smash stab töten zerstör frapper égorger matar golpear".split()
CLAUSE_ENDS = np.isin(np.arange(256), [*b".!?;:,\n"])
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def stem_hashes(words: Words, size: int, sums: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first `size` bytes of all words that have as many, and these words' numbers."""
    at = np.flatnonzero(ends - words.starts >= size)
    starts = words.starts[at]
    hashes = (sums[starts + size] - sums[starts]) * BYTE_POWERS.upto(len(words.data) + 1)[1][starts]
    return mix(hashes + np.uint64(size)), at


def stems_of(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not len(words.hashes):
        return
    powers = BYTE_POWERS.upto(len(words.data) + 1)[0]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[True][words.data] * powers[: len(words.data)])])
    outside = np.flatnonzero(np.concatenate([BYTE_VALUES[False][words.data] == 0, [True]]))
    ends = outside[np.searchsorted(outside, words.starts)]
    ends = np.minimum(ends, np.append(words.starts[1:], len(words.data)))
    for size in STEM_BYTES:
        yield stem_hashes(words, size, sums, ends)


def word_stem(word: str) -> int:
    """The hash of a whole word as a stem."""
    words = words_of(pa.array([word], pa.large_string()), fold_case=True)
    hashes = [int(found[0]) for size, (found, _) in zip(STEM_BYTES, stems_of(words)) if size == len(word.encode())]
    return hashes[0]


# The grammar. Each transducer maps (state, tag) to a state; a tag is the class of a word. Other tags leave the state as it is.
TAGS = ("other", "negation", "report", "target", "intent", "insult", "harm")
MATCHES = ("insult", "harm")


def negation(state: int, tag: str) -> int:
    """A negation reaches over the next three words (states 3 to 1); 4: it reached a match."""
    if state == 4 or state and tag in MATCHES:
        return 4
    return 3 if tag == "negation" else max(0, state - 1)


TRANSDUCERS = {
    "negation": {(s, tag): negation(s, tag) for s in range(5) for tag in TAGS},
    "report": {(s, tag): int(s or tag == "report") for s in range(2) for tag in TAGS},
    "target": {(s, tag): int(s or tag == "target") for s in range(2) for tag in TAGS},
    # 1: someone is addressed, 2: an insult, 3: an insult for someone addressed
    "insult": {(s, tag): s | {"target": 1, "insult": 2}.get(tag, 0) for s in range(4) for tag in TAGS},
    # 1: an intention, 2: harm, 3: intended harm, 4: intended harm to someone
    "threat": {(s, tag): {(0, "intent"): 1, (0, "harm"): 2, (1, "harm"): 3, (3, "target"): 4}.get((s, tag), s) for s in range(5) for tag in TAGS},
}


def composed() -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """The product of the transducers, over the states that can be reached."""
    table, open_ = {}, [(0,) * len(TRANSDUCERS)]
    while open_:
        state = open_.pop()
        if (state, TAGS[0]) in table:
            continue
        for tag in TAGS:
            table[state, tag] = tuple(arcs[part, tag] for part, arcs in zip(state, TRANSDUCERS.values()))
            open_.append(table[state, tag])
    return table


MACHINE = composed()


def kind_of(state: tuple[int, ...]) -> tuple[str, bool, bool, bool] | None:
    """(what the clause does, negated, reported, with a target), or None without a match."""
    negated, reported, target, insult, threat = state
    what = ("", "", "harm", "intended harm", "threat")[threat] or ("", "", "insult", "aimed insult")[insult]
    return (what, negated == 4, bool(reported), bool(target)) if what else None


KINDS = sorted({kind for state, _ in MACHINE if (kind := kind_of(state))})
KIND_NUMBERS = {state: KINDS.index(kind) for state, _ in MACHINE if (kind := kind_of(state))}
FIXED_TAGS = {
    word.encode(): tag
    for tag, words in (("negation", NEGATIONS), ("report", REPORTS), ("target", TARGETS), ("intent", INTENTS))
    for word in words
}


def clause_kind(tags: Iterable[str]) -> int | None:
    """The number of a clause's kind, given the tags of its words."""
    state = (0,) * len(TRANSDUCERS)
    for tag in tags:
        state = MACHINE[state, tag]
    return KIND_NUMBERS.get(state)


@dataclass
class Lexicon:
    """Sorted stem hashes, their weights, and which of them are threats."""

    stems: np.ndarray
    weights: np.ndarray
    threats: np.ndarray

    @classmethod
    def of(cls, learned: list[tuple[int, float]]) -> Lexicon:
        entries = {word_stem(word): (1.0, True) for word in HARMS} | {stem: (w, False) for stem, w in learned}
        stems = np.array(sorted(entries), np.uint64)
        weights, threats = zip(*(entries[int(stem)] for stem in stems))
        return cls(stems, np.array(weights), np.array(threats))

    def features(self, texts: pa.Array) -> np.ndarray:
        """A row per text: weight by kind and over all kinds, in total and per 1000 words, on logarithmic scales."""
        words = words_of(texts, fold_case=True)
        weight, threat = np.zeros(len(words.hashes)), np.zeros(len(words.hashes), bool)
        for hashes, at in stems_of(words):
            place = np.minimum(np.searchsorted(self.stems, hashes), len(self.stems) - 1)
            hit = self.stems[place] == hashes
            place, at = place[hit], at[hit]
            more = self.weights[place] > weight[at]
            weight[at[more]], threat[at[more]] = self.weights[place[more]], self.threats[place[more]]
        sums = np.zeros((len(texts), len(KINDS)))
        matched = np.flatnonzero(weight)
        if len(matched):
            starts = words.starts[matched]
            tags = {int(at): "harm" if threat[i] else "insult" for at, i in zip(starts, matched)}
            lengths = pc.binary_length(texts.cast(pa.large_string())).fill_null(0).to_numpy()
            borders = np.unique(np.concatenate([np.flatnonzero(CLAUSE_ENDS[words.data]) + 1, np.cumsum(lengths) - lengths, [len(words.data)]]))
            clauses, which = np.unique(np.searchsorted(borders, starts, "right") - 1, return_inverse=True)
            weights = np.bincount(which, weight[matched])
            owners = np.searchsorted(np.cumsum(lengths), borders[clauses], "right")
            for begin, end, owner, value in zip(borders[clauses].tolist(), borders[clauses + 1].tolist(), owners.tolist(), weights.tolist()):
                clause = WORD.finditer(words.data[begin:end].tobytes().rstrip(b".!?;:,\n"))
                kind = clause_kind(tags.get(begin + m.start()) or FIXED_TAGS.get(m[0].lower(), "other") for m in clause)
                sums[owner, kind] += value
        sums = np.concatenate([sums, sums.sum(1, keepdims=True)], 1)  # for kinds that the labelled rows lack
        sizes = np.maximum(np.diff(words.bounds), 20)[:, None]
        return np.concatenate([np.log1p(sums), np.log1p(1000 * sums / sizes)], 1)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and, last, the intercept of a ridge-penalised logistic model, by Newton's method."""
    x = np.concatenate([features, np.ones((len(features), 1))], 1)
    penalty = np.diag([*[ridge] * features.shape[1], 1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def without_copies(rows: DataFrame) -> DataFrame:
    """Labelled texts without near copies: of texts that share three of four independent minima of their shingles, one stays."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(0)):
                sets = shingles_of(words_of(texts, fold_case=True), 3)
                least = np.zeros((4, len(texts)), np.uint64)
                full = np.diff(sets.bounds) > 0
                if full.any():
                    for i in range(4):
                        least[i, full] = np.minimum.reduceat(mix(sets.hashes + np.uint64(i)), sets.bounds[:-1][full])
                columns = [pa.array(x.view(np.int64)) for x in least]
                yield pa.RecordBatch.from_arrays([texts.cast(pa.string()), batch.column(1).slice(first, len(texts)), *columns], ["text", "toxic", "m0", "m1", "m2", "m3"])

    signed = rows.mapInArrow(sign, "text string, toxic int, m0 long, m1 long, m2 long, m3 long")
    for shared in combinations(("m0", "m1", "m2", "m3"), 3):
        signed = signed.groupBy(*shared).agg(F.min(F.struct("m0", "m1", "m2", "m3", "text", "toxic")).alias("first")).select("first.*")
    return signed.orderBy("m0", "m1").limit(SAMPLE_ROWS).select("text", "toxic")


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Stems whose share of toxic texts is too high for chance, weighted by their logarithmic odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(0)):
                words, toxic = words_of(texts, fold_case=True), batch.column(1).slice(first, len(texts)).to_numpy()
                owner = words.texts()
                for hashes, at in stems_of(words):
                    stems, owners, _ = counted_by_text(hashes, owner[at])
                    stems, which = np.unique(stems, return_inverse=True)
                    hits = np.bincount(which, toxic[owners], len(stems)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(stems.view(np.int64)), pa.array(hits), pa.array(np.bincount(which, minlength=len(stems)))], ["stem", "toxic", "texts"]
                    )

    totals = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, clean = totals[0] + 1, totals[1] - totals[0] + 1
    stems = sample.mapInArrow(count, "stem long, toxic long, texts long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    hits, misses = F.col("toxic") + 0.5, F.col("texts") - F.col("toxic") + 0.5
    odds = F.log(hits / toxic) - F.log(misses / clean)
    # the texts' likelihood under the stem's own share of toxic texts, against the common share
    gain = hits * F.log(hits / F.col("texts") * (toxic + clean) / toxic)
    strong = stems.filter("toxic >= 3").select("stem", odds.alias("odds"), gain.alias("gain")).filter("odds > 2.5 and gain > 9")
    found = strong.orderBy(F.desc("gain"), "stem").limit(LEXICON_STEMS).collect()
    return Lexicon.of([(row.stem % (1 << 64), row.odds) for row in found])


def feature_rows(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(0)):
                features = lexicon.features(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*features], pa.list_(pa.float64())), batch.column(1).slice(first, len(texts))], ["features", "toxic"]
                )

    return rows.mapInArrow(read, "features array<double>, toxic int")


def score_texts(
    docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Score every text: doc_id, score (0 to 1, higher: more likely toxic), predicted (1 if score >= threshold).

    labelled: (text, toxic 0 or 1) to learn from; rows with other labels are left out, and of the rest SAMPLE_ROWS at most
    are taken, near copies once. Without any, only harm is known. Null and empty texts get the score of a text without
    matches. Rows that repeat an id are scored each; null ids stay null. An empty table gives an empty result. Other
    columns are not read.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int")).filter("toxic in (0, 1)")
    sample = stored(without_copies(rows), "labelled")
    lexicon = learn_lexicon(sample)
    fitted = feature_rows(sample, lexicon).toPandas()
    features = np.array([*fitted["features"]]).reshape(-1, 2 * len(KINDS) + 2)
    weights = fit_logistic(features, fitted["toxic"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                value = 1 / (1 + np.exp(-np.clip(lexicon.features(texts) @ weights[:-1] + weights[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(value), pa.array((value >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    source = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return source.mapInArrow(score, "doc_id long, score double, predicted int")
