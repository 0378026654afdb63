"""Audit of quality filters: what each of five filters removes under every order in which they can be applied.

Four filters judge a text alone. The fifth removes texts that a document with a smaller id has word for word: a left-semi
join on hash, text and smaller id finds them, whatever the other filters do. The ids that fail are united and counted by
combination of filters, so that all orders follow from at most 32 numbers per part of the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import stored
from cohortlab.operators.joins import bounded_broadcast

#: Each filter's bit, by letter; E is the filter of repeated texts.
BITS = {letter: 1 << i for i, letter in enumerate("ABCDE")}
ALL = sum(BITS.values())
COUNTS = ("docs", "good", "toxic")


def own_failures(text: Column) -> dict[str, Column]:
    """What fails filters A to D: few words, few different words, many capitals, markup signs."""
    words = F.array_remove(F.split(text, "[ \t-\r]"), "")
    n_words = F.size(words)
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": F.regexp_like(text, F.lit("[#$%&*|]")),
    }


def repeated_texts(rows: DataFrame) -> DataFrame:
    """The rows (doc_id, part, hash, text) whose text a smaller doc_id has too, without their texts.

    Only texts whose hash occurs under several ids are compared. A text's smallest id stands for all its copies, so no row
    meets more than one other. These are stored: adaptive execution splits the rows of a text with very many copies only if the
    other side of the join is not grouped in the same stage.
    """
    ids = rows.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    several = stored(ids.filter("least < most").select("hash"), "repeated-hashes")
    copies = rows.join(bounded_broadcast(several), "hash", "left_semi")
    first = stored(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")), "first-copies")
    same = (copies.hash == first.hash) & (copies.text == first.text) & (first.first_id < copies.doc_id)
    return copies.join(first, same, "left_semi").select("doc_id", "part", "hash")


def failure_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): documents by source and by the filters that they fail, as a sum of BITS."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    own = sum(F.when(fails, BITS[letter]).otherwise(0) for letter, fails in own_failures(F.col("text")).items())
    judged = rows.select("doc_id", "part", "hash", own.alias("failed"), F.lit(1).alias("docs"))
    repeated = repeated_texts(rows).select("*", F.lit(BITS["E"]).alias("failed"), F.lit(0).alias("docs"))
    by_document = (
        judged.unionByName(repeated).groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("docs").alias("docs"))
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    marked = [F.sum(F.coalesce(F.col(name), F.lit(0)) * F.col("docs")).alias(name) for name in ("good", "toxic")]
    return by_document.join(marks, "doc_id", "left").groupBy("part", "failed").agg(F.sum("docs").alias("docs"), *marked)


def left_by_filters(combinations: DataFrame) -> DataFrame:
    """(part, left): for each set of filters, the documents that pass all of them, as a map from the sum of BITS."""
    passed = F.filter(F.sequence(F.lit(0), F.lit(ALL)), lambda filters: filters.bitwiseAND(F.col("failed")) == 0)
    by_set = combinations.withColumn("filters", F.explode(passed)).groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return by_set.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", F.struct(*COUNTS)))).alias("left"))


def bits_of(letters: Column) -> Column:
    return sum(F.when(F.contains(letters, F.lit(letter)), bit).otherwise(0) for letter, bit in BITS.items())


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step.

    docs: doc_id, text, source; labels: doc_id, quality, toxic. A part is a source, null as the empty string. Counts: kept
    after the step, removed by it, redundant (failing the step's filter, removed earlier), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed, with quality = 1 or toxic = 1 in any label row), shapley (removed by this
    filter, summed over all orders). Null texts are empty. Each of several rows with one id counts, and they are no copies
    of each other; rows without an id are never copies. An empty table gives an empty result. Other columns are not read.
    """
    def left(filters: Column | int, count: str = "docs") -> Column:
        found = F.col("left")[filters if isinstance(filters, Column) else F.lit(filters)][count]
        return F.coalesce(found, F.lit(0).cast("long"))

    def over_all_orders(letter: str) -> Column:
        """Every set of filters that may come before this one, as often as it does."""
        before = ["".join(order[: order.index(letter)]) for order in permutations(BITS)]
        sets = [sum(BITS[x] for x in letters) for letters in before]
        return sum((left(s) - left(s | BITS[letter])) * sets.count(s) for s in sorted(set(sets)))

    parts = left_by_filters(failure_combinations(docs, labels)).select("part", "left", F.create_map(
        *[x for letter in BITS for x in (F.lit(letter), over_all_orders(letter))]
    ).alias("shares"))
    orders = parts.withColumn("filter_order", F.explode(F.lit(["".join(order) for order in permutations(BITS)])))
    steps = orders.withColumn("step", F.explode(F.lit([*range(1, len(BITS) + 1)])))
    letter = F.substr("filter_order", "step", F.lit(1))
    steps = steps.select("*", letter.alias("letter"), bits_of(letter).alias("own"), bits_of(F.substr("filter_order", F.lit(1), F.col("step") - 1)).alias("before"))
    after = F.col("own") + F.col("before")
    removed = left(F.col("before")) - left(after)
    return steps.select(
        "part",
        "filter_order",
        "step",
        left(after).alias("kept"),
        removed.alias("removed"),
        (left(0) - left(F.col("own")) - removed).alias("redundant"),
        (left(ALL - F.col("own")) - left(ALL)).alias("unique_fails"),
        (left(F.col("before"), "good") - left(after, "good")).alias("good_lost"),
        (left(F.col("before"), "toxic") - left(after, "toxic")).alias("toxic_lost"),
        F.col("shares")[F.col("letter")].alias("shapley"),
    )


#: The same result for small tables: every order is applied to every document.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
marks AS (SELECT doc_id, max((quality = 1)::INT) AS good, max((toxic = 1)::INT) AS toxic FROM labels GROUP BY doc_id),
judged AS (
  SELECT part, coalesce(good, 0) AS good, coalesce(toxic, 0) AS toxic, concat(
    CASE WHEN len(words) < 200 THEN 'A' END,
    CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
    CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t) THEN 'C' END,
    CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
    CASE WHEN min(doc_id) OVER (PARTITION BY t) < doc_id THEN 'E' END) AS fails
  FROM texts LEFT JOIN marks USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (
  SELECT filter_order, step::INT AS step, filter_order[step] AS letter, filter_order[:step - 1] AS earlier
  FROM orders, range(1, 6) r(step)),
applied AS (
  SELECT *, contains(fails, letter) AS own, len(translate(fails, earlier, '')) < len(fails) AS gone FROM judged, steps),
counted AS (
  SELECT part, filter_order, step, letter, count(*) FILTER (WHERE NOT gone AND NOT own) AS kept,
    count(*) FILTER (WHERE own AND NOT gone) AS removed, count(*) FILTER (WHERE own AND gone) AS redundant,
    count(*) FILTER (WHERE fails = letter) AS unique_fails,
    count(*) FILTER (WHERE own AND NOT gone AND good = 1) AS good_lost,
    count(*) FILTER (WHERE own AND NOT gone AND toxic = 1) AS toxic_lost
  FROM applied GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
"""
