"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Two similar sets must share a shingle among the rarest few of each, so only
those are indexed. An index list is kept in blocks of equal set size and
position in the set: whether two sets can still be similar from there on is
settled for two blocks at once, and blocks that cannot are skipped. Every set is
first compared with the first one of a list. A set found similar to it takes
over the answers worked out for it, its group of linked documents; only sets
whose groups still differ are compared with each other.

All links of a set lead to its own group, so they are counted there, again from
answers worked out for another set: what two sets have in common follows from
what each has in common with a third one and from where both differ from it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.batch_exchange import REQUEST, answer, answers_of, batch_words, deal_batches, requests, shortened
from starflow.llm.text_arrays import WHITE_SPACE, WordRule, Words, ngram_hashes
from starflow.session import materialize

SHINGLE_WORDS = 3
HEAD_ROUNDS = 6  # after which all pairs still open are compared; results do not depend on it
SIMILARITY = (9, 10)  # common shingles over all shingles, as a fraction of whole numbers
# Sets, and shingles in them, that are compared at once when links are counted. Larger groups are shared among tasks.
BLOCK_SETS, BLOCK_SHINGLES = 2000, 1 << 21
RULE = WordRule.between(WHITE_SPACE, lower=True)

SET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("shingles", T.ArrayType(T.LongType())),
        T.StructField(
            "rare", T.ArrayType(T.StructType([T.StructField("token", T.LongType()), T.StructField("place", T.IntegerType())]))
        ),
    ]
)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and the text of each.

    A text of fewer words than a shingle has is one shingle as a whole.
    """
    hashes, first = ngram_hashes(words, length)
    hashes, texts = [hashes], [words.texts[first]]
    for short in range(1, length):
        some, first = ngram_hashes(words, short)
        whole = words.counts[words.texts[first]] == short
        hashes.append(some[whole])
        texts.append(words.texts[first[whole]])
    hashes, texts = np.concatenate(hashes), np.concatenate(texts)
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], texts[new]


def ask_frequencies(table: pa.Table, length: int, ranges: int) -> pa.Table:
    """The batch's shingles and in how many of its documents each stands."""
    hashes, _ = shingle_sets(batch_words(table, RULE)[1], length)
    distinct, counts = np.unique(shortened(hashes, ranges), return_counts=True)
    return requests(table.column("batch")[0].as_py(), distinct, counts.astype(np.int32), ranges)


def frequency_classes(distinct: np.ndarray, which: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Documents per shingle on a logarithmic scale; 0 stands for a single one."""
    return np.minimum(np.round(8 * np.log2(np.bincount(which, counts, len(distinct)))), 255)[which]


def index_batch(table: pa.Table, answers: pa.Table, length: int, share: tuple[int, int], ranges: int) -> pa.Table:
    """Size of each document's set and, where it may have a similar one, the set and its rarest shingles."""
    ids, words = batch_words(table, RULE)
    hashes, texts = shingle_sets(words, length)
    keys = shortened(hashes, ranges)
    classes = answers_of(answers, 1)[np.searchsorted(np.unique(keys), keys)] if len(keys) else np.zeros(0, np.uint8)
    order = np.lexsort((hashes, classes, texts))
    bounds = np.searchsorted(texts, np.arange(len(ids) + 1))
    rows = []
    for k, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        size = end - start
        # A similar set has at least so many shingles in common; it misses no more than the rest.
        rare = order[start : end - -(-size * share[0] // share[1]) + 1] if size else order[:0]
        places = np.flatnonzero(classes[rare])
        row = {"id": ids[k], "size": size, "set_key": None, "shingles": None, "rare": None}
        if len(places):
            own = hashes[start:end].view(np.int64)
            row["set_key"] = hashlib.sha256(own.tobytes()).digest()[:16]
            row["shingles"] = own
            row["rare"] = [{"token": t, "place": p} for t, p in zip(own[rare[places] - start].tolist(), places.tolist(), strict=True)]
        rows.append(row)
    kinds = pa.schema(
        [
            ("id", pa.int64()),
            ("size", pa.int64()),
            ("set_key", pa.binary()),
            ("shingles", pa.list_(pa.int64())),
            ("rare", pa.list_(pa.struct([("token", pa.int64()), ("place", pa.int32())]))),
        ]
    )
    return pa.Table.from_pylist(rows, kinds)


def _similar(common: Column, size: Column, other: Column, share: tuple[int, int]) -> Column:
    """Whether ``common`` shingles suffice for two sets of these sizes."""
    return common * (share[0] + share[1]) >= (size + other) * share[0]


def _can_be_similar(a: str, b: str, share: tuple[int, int]) -> Column:
    """Whether sets of two blocks can be similar if the shingle at these places is their rarest common one."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return _similar(left, F.col(f"{a}.size"), F.col(f"{b}.size"), share)


def verify(pairs: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar, counted over their whole sets."""
    first = sets.select(F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(first, "a").join(second, "b").where(_similar(common, F.col("a_size"), F.col("b_size"), share)).select("a", "b")


def follow(to: DataFrame) -> DataFrame:
    """``node`` and the ``component`` where a path of ``to`` ends. Each round doubles the steps taken at once."""
    while True:
        further = to.select(F.col("node").alias("component"), F.col("component").alias("next"))
        to = materialize(to.join(further, "component").select("node", F.col("next").alias("component"), (F.col("next") != F.col("component")).alias("moved")))
        if to.where("moved").isEmpty():
            return to.drop("moved")


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of links.

    There must be a link at least.

    In each round every node joins its smallest neighbour, and that one's, to the
    end. The links between joined nodes go on to the next round, until none is left.
    """
    edges, steps = materialize(links.select("a", "b").distinct()), []
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
        to = follow(to)
        steps.append(to)
        ends = [to.select(F.col("node").alias(c), F.col("component").alias(f"{c}_to")) for c in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to")
        edges = materialize(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
    result = steps.pop()
    while steps:
        further = result.select(F.col("node").alias("component"), F.col("component").alias("last"))
        result = steps.pop().join(further, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return materialize(result)


def _open_lists(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The entries, with the group of each set, of the index lists that hold several groups."""
    if groups is None:
        grouped = entries.withColumn("component", F.col("node"))
    else:
        grouped = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = grouped.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return materialize(grouped.join(several.where("least <> most").select("token"), "token", "left_semi"))


def _heads(lists: DataFrame, share: tuple[int, int]) -> DataFrame:
    """One pair per set: with the first set of one of its lists, the smallest that may be similar."""
    first = F.min(F.struct("component", "node", "size", "place")).alias("head")
    x, y = lists.alias("x"), lists.groupBy("token").agg(first).select("token", "head.*").alias("y")
    meet = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") > F.col("y.component")) & _can_be_similar("x", "y", share)
    nearest = x.join(y, meet).groupBy(F.col("x.node").alias("node")).agg(F.min("y.node").alias("head"))
    return nearest.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()


def _remaining(lists: DataFrame, share: tuple[int, int]) -> DataFrame:
    """All pairs of sets of different groups that stand in blocks of one list that may be similar."""
    block = ["token", "size", "place", "component"]
    parts = materialize(lists.select(*block).distinct())
    x, y = parts.alias("x"), parts.alias("y")
    meet = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") < F.col("y.component")) & _can_be_similar("x", "y", share)
    pairs = x.join(y, meet).select("x.token", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "xy" for c in block[1:]])
    for side, name in (("x", "a"), ("y", "b")):
        own = lists.select("token", F.col("node").alias(name), *[F.col(c).alias(f"{side}_{c}") for c in block[1:]])
        pairs = pairs.join(own, ["token", *[f"{side}_{c}" for c in block[1:]]])
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def link_sets(sets: DataFrame, share: tuple[int, int]) -> DataFrame | None:
    """Groups of linked sets, as by ``connect``, from ``node``, ``size``, ``shingles`` and ``rare``."""
    entries = materialize(sets.select("node", "size", F.inline("rare")))
    groups, links, tried = None, None, None
    lists = _open_lists(entries, groups)
    # Most sets are linked with the first set of a list and need no comparison with the others.
    for _ in range(HEAD_ROUNDS):
        pairs = _heads(lists, share)
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        found = materialize(verify(pairs, sets, share))
        tried = pairs if tried is None else tried.unionAll(pairs)
        if found.isEmpty():
            break
        links = found if links is None else links.unionAll(found)
        groups = connect(links)
        lists = _open_lists(entries, groups)
    rest = materialize(_remaining(lists, share).join(tried, ["a", "b"], "left_anti"))
    found = materialize(verify(rest, sets, share))
    if not found.isEmpty():
        groups = connect(found if links is None else links.unionAll(found))
    return groups


def common_shingles(shingles: np.ndarray, sizes: np.ndarray, first: int) -> np.ndarray:
    """How many shingles each of the ``first`` sets has in common with each other one, or, if these are all, with each of them.

    ``shingles`` holds the sets end to end. Only shingles in which two sets
    differ from the very first set are compared; the rest is known from it.
    """
    distinct, which = np.unique(shingles, return_inverse=True)
    sets = np.repeat(np.arange(len(sizes)), sizes)
    in_model = np.zeros(len(distinct), bool)
    in_model[which[: sizes[0]]] = True
    with_model = np.bincount(sets[in_model[which]], minlength=len(sizes))
    holders = np.bincount(which, minlength=len(distinct))
    column = np.full(len(distinct), -1)
    differ = np.flatnonzero(np.where(in_model, len(sizes) - holders, holders) > 1)
    column[differ] = np.arange(len(differ))
    place = column[which]
    order = np.argsort(place, kind="stable")
    place, sets = place[order], sets[order]
    others = slice(first if first < len(sizes) else 0, None)
    common = (with_model[:first, None] + with_model[None, others] - sizes[0]).astype(np.float64)
    for start in range(0, len(differ), 1024):
        part = differ[start : start + 1024]
        low, high = np.searchsorted(place, [start, start + len(part)])
        differs = np.zeros((len(sizes), len(part)), np.float32)
        differs[sets[low:high], place[low:high] - start] = 1
        differs -= in_model[part]
        common += differs[:first] @ differs[others].T
    return common


LINKS = "node long, n_links long"


def links_in_blocks(table: pa.Table, share: tuple[int, int]) -> pa.Table:
    """The links of each set within the pairs of blocks that ``table`` holds; a set counts once for each of its copies."""
    table = table.sort_by([(c, "ascending") for c in ("component", "low", "high", "block")]).combine_chunks()
    component, low, high, block, size, copies = (table.column(c).to_numpy() for c in ("component", "low", "high", "block", "size", "copies"))
    shingles = table.column("shingles").combine_chunks().flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(size)])
    new = (np.diff(component) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
    edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(size)]
    links = np.zeros(len(size), np.int64)
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        middle = start + int(np.searchsorted(block[start:end], low[start], side="right"))
        within = low[start] == high[start]
        if middle == start or (middle == end and not within):
            continue  # one of the two blocks is empty
        others = slice(start if within else middle, end)
        common = common_shingles(shingles[ends[start] : ends[end]], size[start:end], middle - start)
        linked = common * (share[0] + share[1]) >= (size[start:middle, None] + size[None, others]) * share[0]
        if within:
            np.fill_diagonal(linked, False)
        links[start:middle] += linked @ copies[others]
        if not within:
            links[others] += copies[start:middle] @ linked
    return pa.table({"node": table.column("node"), "n_links": pa.array(links)})


def count_links(grouped: DataFrame, share: tuple[int, int]) -> DataFrame:
    """``node`` and ``n_links``, the documents with another, similar set.

    ``grouped`` has ``node``, ``component``, ``size``, ``shingles`` and
    ``copies``, the number of documents with that set. A large group is cut into
    blocks, and each pair of blocks is a piece of work of its own; no pair of
    sets becomes a row. The work for a group grows with the square of its
    different sets, as the number of links may.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    groups = materialize(grouped.groupBy("component").agg(blocks.alias("blocks"), F.sum("size").alias("shingles")))
    work = groups.agg(F.sum(F.col("shingles") * F.col("blocks"))).first()[0] or 0
    tasks = 1 + int(work) // BLOCK_SHINGLES + int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        grouped.join(groups.select("component", "blocks"), "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks)))
        .select("task", "component", "low", "high", "block", "node", "size", "copies", "shingles")
    )
    counted = dealt.groupBy("task").applyInArrow(lambda t: links_in_blocks(t, share), LINKS)
    return counted.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    share: tuple[int, int] = SIMILARITY,
    with_links: bool = True,
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and, ``with_links``, ``n_links`` of each document.

    Two documents are linked when their sets of lower-cased word shingles have
    a Jaccard similarity of at least ``share``; ``component_id`` is the smallest
    id reachable over links, ``n_links`` the number of documents linked with
    this one, copies included. Documents without words have an empty set and are
    linked with none. A row without id is linked with none and has a NULL
    component; rows with one id count as one document each. Ids are whole numbers.
    """
    dealt, ranges = deal_batches(docs, id_col, text_col)
    groups = lambda rows: rows.groupBy("batch")
    asked = groups(dealt).applyInArrow(lambda t: ask_frequencies(t, shingle_words, ranges), REQUEST)
    counted = answer(asked, 1, np.int32, frequency_classes)
    indexed = groups(dealt).cogroup(groups(counted)).applyInArrow(lambda t, a: index_batch(t, a, shingle_words, share, ranges), SET_SCHEMA)
    indexed = materialize(indexed)

    # Equal sets are one node of the graph. Different sets may have one id, so nodes get numbers, in the order of ids:
    # a list's first set is then the earliest document's, which later ones were often copied from.
    open_sets = indexed.where("id is not null and set_key is not null")
    equal = open_sets.groupBy("set_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    ordered = equal.repartitionByRange("id", "set_key").sortWithinPartitions("id", "set_key")
    nodes = materialize(ordered.withColumn("node", F.monotonically_increasing_id()))
    sets = materialize(
        open_sets.join(nodes, ["set_key", "id"]).dropDuplicates(["set_key"]).select("node", "copies", "size", "shingles", "rare")
    )
    linked = link_sets(sets, share)
    known = nodes.select("set_key", F.col("id").alias("component_id"), (F.col("copies") - 1).alias("n_links"))
    if linked is not None:
        first = nodes.select(F.col("node").alias("component"), F.col("id").alias("least"))
        known = nodes.join(linked.join(first, "component"), "node", "left")
        links = F.col("copies") - 1
        if with_links:
            known = known.join(count_links(sets.join(linked, "node"), share), "node", "left")
            links += F.coalesce("n_links", F.lit(0))
        known = known.select("set_key", F.coalesce("least", "id").alias("component_id"), links.alias("n_links"))
    result = ["id", "size", "component_id", "n_links"]
    found = open_sets.select("id", "size", "set_key").join(materialize(known), "set_key").select(result)
    alone = indexed.where("id is null or set_key is null").select("id", "size", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    found = found.unionAll(alone).toDF(id_col, "n_shingles", "component_id", "n_links")
    return found if with_links else found.drop("n_links")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller id.

    Rows without id stay. Rows with one id stay or go together, so ids should be unique.
    """
    copies = near_duplicates(docs, id_col, text_col, with_links=False, **options).where(F.col("component_id") != F.col(id_col)).select(id_col)
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def document_components(spark, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate texts in ``documents``, and each text's number of links."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
