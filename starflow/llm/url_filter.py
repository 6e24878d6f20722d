"""Decides from its URL alone whether a page is wanted.

Rules for hosts and paths decide first, the longest that fits. All other URLs
are judged by a logistic regression on hashed character n-grams of host and
path, learnt from a small table of labelled URLs. Everything, the training
included, is built of SQL functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Starting examples; pass a larger table where one is at hand.
BLOCKED_URLS = (
    "http://cheap-pills-online.test/buy/viagra",
    "http://www.pills-discount.test/order",
    "http://casino-royal.test/slots/win",
    "http://win-big-casino.test/jackpot",
    "http://free-bets-today.test/odds",
    "http://sports-bets.test/bonus",
    "http://ads-network.test/click?id=1",
    "http://track-ads.test/pixel/1.gif",
    "http://spam-mail-farm.test/links",
    "http://link-farm.test/seo/backlinks",
    "http://xxx-videos.test/adult/free",
    "http://adult-cams.test/live",
    "http://payday-loans-fast.test/apply",
    "http://replica-watches.test/sale",
    "http://free-download-crack.test/keygen",
    "http://poker-casino.test/play",
)
ALLOWED_URLS = (
    "https://www.city-library.test/catalogue/history",
    "https://news.daily-herald.test/2024/05/politics",
    "https://blog.gardening.test/en/roses.html",
    "https://docs.software.test/guide/install",
    "https://university.test/research/physics",
    "https://museum.test/exhibitions/2023",
    "https://m.weather.test/forecast/today",
    "https://recipes.test/soup/tomato.html",
    "https://www.town-council.test/meetings",
    "https://science-journal.test/articles/1042",
    "https://travel.test/fr/paris",
    "https://encyclopedia.test/wiki/river",
    "https://www.school.test/timetable",
    "https://forum.cycling.test/thread/77",
    "https://hospital.test/patients/visits",
    "https://books.test/novel/review",
)

SLOTS = 2048
NGRAM = 4
SAMPLE_URLS = 1_000
PASSES = 20
RATE = 0.5


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Host, path and verdict of the longest rule that fits, or NULL."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    return F.coalesce(
        F.lit(None).cast("struct<rule:string,verdict:string>"),
        *[
            F.when(
                ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in longest_first
        ],
    )


def ngram_slots(host: Column, path: Column) -> Column:
    """The slots of the distinct n-grams of host and path, each kind hashed apart."""

    def slots(text: Column, seed: str) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - (NGRAM - 1), F.lit(1)))
        return F.transform(places, lambda i: F.pmod(F.xxhash64(F.lit(seed), F.substring(text, i, F.lit(NGRAM))), F.lit(SLOTS)).cast("int"))

    return F.array_distinct(F.concat(slots(F.concat(F.lit("."), host, F.lit(".")), "host"), slots(path, "path")))


def probability(slots: Column, weights: Column) -> Column:
    """Probability that a URL with these slots is unwanted. The last weight is the intercept."""
    total = F.aggregate(slots, F.lit(0.0), lambda sum, slot: sum + F.get(weights, slot))
    return 1 / (1 + F.exp(-(total / F.sqrt(F.size(slots)) + F.get(weights, F.lit(SLOTS)))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starting examples as a table of ``url`` and ``blocked`` (1 or 0)."""
    rows = [(url, 1) for url in BLOCKED_URLS] + [(url, 0) for url in ALLOWED_URLS]
    table = F.array(*[F.struct(F.lit(url).alias("url"), F.lit(blocked).alias("blocked")) for url, blocked in rows])
    return spark.range(1).select(F.inline(table))


def train(labelled: DataFrame) -> DataFrame:
    """One row with the ``weights`` learnt from a table of ``url`` and ``blocked``.

    At most ``SAMPLE_URLS`` of its rows are used, those with the smallest
    hashes. Training is one fold over the examples, repeated ``PASSES`` times:
    each example moves the weights of its own slots by its error. Rows with a
    NULL are left out; without any row all weights are 0.
    """
    known = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    sample = known.distinct().orderBy(F.xxhash64("url"), "url", "label").limit(SAMPLE_URLS)
    slots = ngram_slots(host_of(F.col("url")), path_of(F.col("url")))
    value = 1 / F.sqrt(F.size("slots"))
    # The example as one value per weight, the last for the intercept.
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS)),
        lambda i: F.when(i == SLOTS, F.lit(1.0)).when(F.array_contains("slots", i), value).otherwise(F.lit(0.0)),
    )
    examples = sample.withColumn("slots", slots).select(F.struct(F.xxhash64("url").alias("order"), "label", dense.alias("values")).alias("example"))

    def learn(weights: Column, example: Column) -> Column:
        products = F.zip_with(weights, example["values"], lambda w, x: w * x)
        margin = F.aggregate(products, F.lit(0.0), lambda sum, x: sum + x)
        step = RATE * (example["label"] - 1 / (1 + F.exp(-margin)))
        # The step is put into an array so that it is worked out once, not for each weight.
        return F.get(F.transform(F.array(step), lambda s: F.zip_with(weights, example["values"], lambda w, x: w + s * x)), F.lit(0))

    lessons = F.flatten(F.array_repeat(F.array_sort(F.collect_list("example")), PASSES))
    start = F.array_repeat(F.lit(0.0), SLOTS + 1)
    return examples.agg(lessons.alias("lessons")).select(F.aggregate("lessons", start, learn).alias("weights"))


def judge(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES, url_col: str = "url", threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted`` (a probability) to each page.

    ``rule`` is NULL where none fits; the verdict is then "block" from
    ``threshold`` on. A NULL URL, or one without ``://``, has an empty host and
    path. Existing columns with these names are replaced.
    """
    learnt = train(labelled).first()["weights"]  # one number per slot
    weights = F.split(F.lit(",".join(map(repr, learnt))), ",").cast("array<double>")
    url = pages["`" + url_col.replace("`", "``") + "`"]
    host, path = host_of(url), path_of(url)
    parts = pages.withColumns({"host": host, "path": path, "__rule": fitting_rule(host, path, rules)})
    scored = parts.withColumn("unwanted", probability(ngram_slots(F.col("host"), F.col("path")), weights))
    own = F.when(F.col("unwanted") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    return scored.withColumns(
        {"rule": F.col("__rule.rule"), "verdict": F.coalesce(F.col("__rule.verdict"), own)}
    ).drop("__rule")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every URL of ``pages``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge(pages, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "unwanted")
