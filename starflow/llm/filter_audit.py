"""How the filters of a corpus interact: what each removes, alone and after others.

Each document fails some of five filters; the failures are kept as bits. A text
that a document with a smaller id already has fails too. That is found by a
left-semi join on the text's hash, the exact text and a smaller id, against one
row per repeated text. All orders of the filters are then worked out from the
number of documents per combination of bits, without looking at a text again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.text_arrays import quoted
from starflow.session import materialize

FILTERS = "ABCDE"
BITS = {name: 1 << k for k, name in enumerate(FILTERS)}
LEAST_WORDS = 200
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Copies of one text that a task takes; more are dealt over several. The hashes of such texts go
# to every executor: at most one for so many rows of the table.
TASK_COPIES = 10_000


def text_failures(text: Column) -> Column:
    """The bits of the filters that look at one text only.

    A: under 200 words; B: distinct words are under half of all; C: capital
    letters A-Z are over 2 % of all characters; D: has one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(failed, BITS[name]).otherwise(0) for name, failed in fails.items()), F.lit(0))


def repeated_texts(docs: DataFrame, task_copies: int = TASK_COPIES) -> DataFrame:
    """The rows of ``docs`` (``id``, ``hash``, ``text`` and others) whose text a row with a smaller id has."""
    counts = docs.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"))
    counts = materialize(counts.where("copies > 1"))
    several = docs.join(counts.select("hash"), "hash", "left_semi").where("id is not null")
    first = several.groupBy("hash", "text").agg(F.min("id").alias("first_id"))
    # Copies of a very frequent text are dealt over several tasks, each with the text's first row.
    frequent = F.broadcast(counts.where(F.col("copies") >= task_copies).select("hash", F.ceil(F.col("copies") / task_copies).cast("int").alias("tasks")))
    tasks = F.coalesce("tasks", F.lit(1))
    dealt = several.join(frequent, "hash", "left").withColumn("task", F.pmod(F.xxhash64("id"), tasks)).drop("tasks")
    sent = first.join(frequent, "hash", "left").withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1)))
    sent = sent.select(*[F.col(c).alias(f"sent_{c}") for c in ("hash", "task", "text", "first_id")])
    same = [F.col(c) == F.col(f"sent_{c}") for c in ("hash", "task", "text")]
    return dealt.join(sent, [*same, F.col("sent_first_id") < F.col("id")], "left_semi").drop("task")


def mark_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id``, ``part``, ``failed`` (the bits of ``BITS``) and ``docs``, the number of rows with all of these."""
    column = lambda name: docs[quoted(name)]
    text = F.coalesce(column(text_col), F.lit(""))
    rows = docs.select(
        column(id_col).alias("id"), F.coalesce(column(part_col), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text")
    )
    # Rows with one id are told apart by their texts.
    alone = rows.select("id", "part", "hash", text_failures(F.col("text")).alias("failed"), F.lit(1).alias("docs"))
    again = repeated_texts(rows).select("id", "part", "hash", F.lit(BITS["E"]).alias("failed"), F.lit(0).alias("docs"))
    return alone.unionAll(again).groupBy("id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("docs").alias("docs")).drop("hash")


def _total(combinations: str, wanted, measure) -> Column:
    """Sum of ``measure`` over the wanted combinations of failures."""
    return F.aggregate(F.filter(combinations, wanted), F.lit(0).cast("long"), lambda total, c: total + measure(c))


def order_filters(combinations: DataFrame) -> DataFrame:
    """What each filter does in each order, from documents per ``part`` and ``failed`` bits."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    measures = ("failed", "docs", "good", "toxic")
    parts = combinations.groupBy("part").agg(F.collect_list(F.struct(*measures)).alias("found"))
    steps = parts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    bits = lambda letters: sum((F.when(F.contains(letters, F.lit(name)), bit).otherwise(0) for name, bit in BITS.items()), F.lit(0))
    steps = steps.withColumn("own", bits(F.substring("filter_order", F.col("step"), F.lit(1))))
    steps = steps.withColumn("before", bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    own, before = F.col("own"), F.col("before")
    fails = lambda c, bits: c["failed"].bitwiseAND(bits) != 0
    removed = lambda c: fails(c, own) & ~fails(c, before)
    docs = lambda c: c["docs"]
    # A document is removed by each of its failed filters in equally many orders.
    share = lambda c: (c["docs"] * len(orders) / F.bit_count(c["failed"])).cast("long")
    results = {
        "kept": (lambda c: ~fails(c, own) & ~fails(c, before), docs),
        "removed": (removed, docs),
        "redundant": (lambda c: fails(c, own) & fails(c, before), docs),
        "unique_fails": (lambda c: c["failed"] == own, docs),
        "good_lost": (removed, lambda c: c["good"]),
        "toxic_lost": (removed, lambda c: c["toxic"]),
        "shapley": (lambda c: fails(c, own), share),
    }
    return steps.select("part", "filter_order", "step", *[_total("found", *how).alias(name) for name, how in results.items()])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """For each part of the corpus, order of the five filters and step: what the step's filter does there.

    ``kept`` and ``removed`` count documents after and in this step,
    ``redundant`` those failing its filter that are gone already,
    ``unique_fails`` those failing no other, ``good_lost`` and ``toxic_lost``
    the removed ones with ``quality`` or ``toxic`` 1 in ``labels``, ``shapley``
    all that the filter removes over all orders.

    A NULL text counts as empty, a NULL part as an empty name. Rows without id
    repeat no other and have no labels. Repeated rows each count, and repeat no
    other by themselves. An id labelled several times is good or toxic if one of
    its rows says so. Without documents there are no parts and no rows.
    """
    marked = materialize(mark_failures(docs, id_col, text_col, part_col))
    says = lambda name: F.max(F.when(labels[name] == 1, 1).otherwise(0)).alias(name)
    known = labels.groupBy(labels[quoted(id_col)].alias("id")).agg(says("quality"), says("toxic"))
    none = F.lit(0).cast("long")
    counted = marked.select("part", "failed", "docs", none.alias("good"), none.alias("toxic"))
    labelled = marked.join(known, "id").select("part", "failed", none.alias("docs"), F.col("docs") * F.col("quality"), F.col("docs") * F.col("toxic"))
    sums = [F.sum(name).alias(name) for name in ("docs", "good", "toxic")]
    return order_filters(counted.unionAll(labelled).groupBy("part", "failed").agg(*sums))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters interact on each source of ``documents``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)


# The same by applying every order to every document.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words FROM documents),
firsts AS (SELECT text, min(doc_id) AS first_id FROM texts GROUP BY text),
failures AS (
  SELECT doc_id, part,
         CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN first_id < doc_id THEN 'E' ELSE '' END AS failed
  FROM texts JOIN firsts USING (text)),
marked AS (
  SELECT part, failed, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS is_toxic, count(*) AS n
  FROM failures LEFT JOIN (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id) USING (doc_id)
  GROUP BY ALL),
letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, CAST(unnest(range(1, 6)) AS INTEGER) AS step FROM orders),
ends AS (
  SELECT marked.*, filter_order, coalesce(min(step) FILTER (contains(failed, filter_order[step])), 6) AS gone
  FROM marked, steps GROUP BY ALL),
counts AS (
  SELECT part, filter_order, step, filter_order[step] AS own,
         sum(CASE WHEN gone > step THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN gone = step THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN gone < step AND contains(failed, own) THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN failed = own THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN gone = step AND good THEN n ELSE 0 END) AS good_lost,
         sum(CASE WHEN gone = step AND is_toxic THEN n ELSE 0 END) AS toxic_lost
  FROM ends JOIN steps USING (filter_order) GROUP BY part, filter_order, step)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM counts
"""
