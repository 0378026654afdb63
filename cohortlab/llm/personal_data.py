"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Spans that match a strict pattern and its check are certain, and serve as seeds. Texts hold more such data in looser forms:
phone numbers without a country code, addresses written out as "name at host dot com". Whether a loose form means personal
data depends on the words before it. These are learned from the corpus itself, in rounds over the graph of contexts and
values: a context that mostly introduces known values of a kind makes the other values that it introduces known, and these
support further contexts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import stored
from cohortlab.llm.words import Words, chunks, runs_of, words_of
from cohortlab.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

KINDS = ("email", "ip", "card", "phone")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Forms that may be personal data of a kind if their context says so, with the fewest and most digits.
LOOSE = {
    "email": (re.compile(r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?| at )[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++", re.I), 0, 99),
    "ip": (re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"), 1, 32),
    "card": (re.compile(r"(?<![\w.+])[0-9](?:[ ./-]?[0-9])++"), 13, 19),
    "phone": (re.compile(r"(?<![\w.+])\(?[0-9](?:[ ()./-]{0,2}[0-9])++"), 7, 15),
}
#: A context is one word or two; it counts if it introduces so many different known values, if these are so large a share of
#: its values, and if it introduces this kind of data, and no other, in so large a share of its uses.
MIN_VALUES, MIN_KNOWN, MIN_SHARE = 5, 0.2, 0.5
#: Characters before a span in which its context must lie, and signs that may stand between them.
CONTEXT_CHARS, OPENING = 100, "\"'([{<"
ROUNDS = 5
SCHEMA = (
    "row long, doc_id long, spans array<struct<kind: int, start: int, stop: int, known: boolean, value: long, contexts: array<long>>>"
)
SPANS = pa.list_(
    pa.struct(
        {"kind": pa.int32(), "start": pa.int32(), "stop": pa.int32(), "known": pa.bool_(), "value": pa.int64(), "contexts": pa.list_(pa.int64())}.items()
    )
)


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a run of name characters and a host after it, found from the @ sign: long runs are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            yield start, done
        else:
            done = at
        at = text.find("@", max(done, at + 1))


def certain_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of everything that matches a strict pattern and its check."""
    for start, end in emails(text):
        yield 0, start, end
    for m in IP.finditer(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m.groups()):
            yield 1, m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            yield 2, m.start(), m.end()
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            yield 3, m.start(), m.end()


def loose_spans(text: str, certain: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of loose forms that overlap no certain span. One form can be of several kinds."""
    taken = sorted((start, end) for _, start, end in certain)
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else []
    for kind, name in enumerate(KINDS):
        pattern, least, most = LOOSE[name]
        for m in pattern.finditer(text):
            before = bisect_left(taken, (m.end(),))
            apart = not before or reach[before - 1] <= m.start()
            if apart and least <= len(digits_of(m[0])) <= most and not text[m.end() : m.end() + 1].isalnum():
                yield kind, m.start(), m.end()


def words_before(text: str, start: int) -> str:
    """The text before a span, without a word that CONTEXT_CHARS cuts; nothing if the span begins inside a word."""
    left = text[max(0, start - CONTEXT_CHARS) : start]
    left = (left.partition(" ")[2] if start > CONTEXT_CHARS else left).rstrip(OPENING)
    return left if left.endswith((":", "=")) or left[-1:].isspace() else ""


def context_words(texts: pa.Array) -> Words:
    """Words in lower case, where ":" and "=" end a word."""
    for sign in ":=":
        texts = pc.replace_substring(texts, sign, f"{sign} ")
    return words_of(texts, fold_case=True)


def contexts_of(lefts: list[str]) -> list[list[int]]:
    """Hashes of the last word and of the last two words of each text."""
    words = context_words(pa.array(lefts, pa.large_string()))
    pairs = runs_of(words, 2)
    last = [part.hashes[part.bounds[1:] - 1].view(np.int64).tolist() if len(part.hashes) else [] for part in (words, pairs)]
    counts = [np.diff(part.bounds).tolist() for part in (words, pairs)]
    return [[hashes[i] for hashes, n in zip(last, counts) if hashes and n[i]] for i in range(len(lefts))]


def value_of(kind: int, text: str) -> int:
    """A number for what a span says, however it is spaced."""
    plain = text.lower() if KINDS[kind] in ("email", "ip") else digits_of(text)
    return int.from_bytes(blake2b(f"{kind}{plain}".encode(), digest_size=8).digest(), "big", signed=True)


def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column(2)):
            rows, lefts = [], []
            for text in texts.to_pylist():
                certain = [*certain_spans(text)]
                spans = [(*span, True) for span in certain] + [(*span, False) for span in loose_spans(text, certain)]
                rows.append([{"kind": k, "start": a, "stop": b, "known": sure, "value": value_of(k, text[a:b])} for k, a, b, sure in spans])
                lefts += [words_before(text, a) for _, a, _, _ in spans]
            for span, contexts in zip(chain.from_iterable(rows), contexts_of(lefts)):
                span["contexts"] = contexts
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), batch.column(1).slice(first, len(texts)), pa.array(rows, SPANS)],
                ["row", "doc_id", "spans"],
            )


def context_uses(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """(context, uses): how often each of the contexts occurs in all texts."""
    few = contexts.count() <= DEFAULT_BROADCAST_ROWS
    wanted = np.array([r.context for r in contexts.collect()], np.int64).view(np.uint64) if few else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in chunks(batch.column(0)):
                words = context_words(chunk)
                hashes = np.concatenate([words.hashes, runs_of(words, 2).hashes])
                found, uses = np.unique(hashes if wanted is None else hashes[np.isin(hashes, wanted)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(uses)], ["context", "uses"])

    counted = texts.mapInArrow(count, "context long, uses long").groupBy("context").agg(F.sum("uses").alias("uses"))
    return stored(counted if few else counted.join(contexts, "context", "left_semi"), "context-uses")


def telling_contexts(edges: DataFrame, uses: DataFrame) -> DataFrame:
    """(context, kind) of the contexts that introduce one kind of personal data and little else."""
    by_kind = edges.groupBy("context", "kind").agg(
        F.count_if("known").alias("known"), F.count("*").alias("found"), F.sum("mentions").alias("mentions")
    )
    whole = by_kind.groupBy("context").agg(F.sum("known").alias("all_known"), F.collect_list(F.struct("kind", "known", "found", "mentions")).alias("kinds"))
    scored = whole.join(uses, "context").select("context", "uses", "all_known", F.inline("kinds"))
    share = F.col("known") / F.col("all_known") * F.least(F.lit(1.0), F.col("mentions") / F.col("uses"))
    enough = (F.col("known") >= MIN_VALUES) & (F.col("known") >= MIN_KNOWN * F.col("found"))
    return scored.filter(enough & (share >= MIN_SHARE)).select("context", "kind")


def learned_values(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(value): loose forms that are personal data by their contexts.

    The graph has an edge for each context and value. In every round the contexts are scored by the values known so far, and
    all values of the telling ones become known, until nothing is added or ROUNDS are over.
    """
    spans = found.select(F.inline("spans")).select("kind", "known", "value", F.explode("contexts").alias("context"))
    edges = stored(spans.groupBy("context", "kind", "value").agg(F.max("known").alias("known"), F.count("*").alias("mentions")), "contexts")
    often = edges.groupBy("context", "kind").count().filter(F.col("count") >= MIN_VALUES).select("context").distinct()
    uses = context_uses(texts, stored(often, "frequent-contexts"))
    edges = edges.join(bounded_broadcast(uses.select("context")), "context", "left_semi")
    values, size = edges.select("value").limit(0), 0
    for _ in range(ROUNDS):
        now = edges.join(values.withColumn("new", F.lit(True)), "value", "left").withColumn("known", F.coalesce("new", "known"))
        telling = telling_contexts(now, uses)
        values = stored(edges.filter("not known").join(telling, ["context", "kind"], "left_semi").select("value").distinct(), "learned-values")
        before, size = size, values.count()
        if size == before:
            break
    return values


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    One row per input row: doc_id and spans (kind, start, stop, certain) by kind in the order of KINDS, then start. Positions
    count characters from 0, `stop` is the first one after the span. Certain spans match a strict pattern; the others are
    learned from their contexts and overlap no certain one. Null and empty texts have no spans. Repeated rows and ids are
    treated each; null ids stay null. An empty table gives an empty result. Other columns are not read.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = stored(source.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(find_spans, SCHEMA), "spans")
    values = learned_values(found, source.select("text"))
    loose = found.select("row", F.inline("spans")).filter("not known").join(values, "value", "left_semi")
    learned = loose.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "stop", "known")).alias("learned"))
    certain = F.transform(F.filter("spans", lambda span: span.known), lambda span: F.struct(span.kind, span.start, span.stop, span.known))
    spans = F.array_sort(F.concat(certain, F.coalesce("learned", F.array())))
    names = F.lit([*KINDS])
    named = lambda span: F.struct(
        F.get(names, span.kind).alias("kind"), span.start.alias("start"), span.stop.alias("stop"), span.known.alias("certain")
    )
    return found.join(learned, "row", "left").select("doc_id", F.transform(spans, named).alias("spans"))
