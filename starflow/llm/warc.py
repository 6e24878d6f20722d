"""Web archives (WARC 1.1) of crawled pages, and the ordered history of their captures.

Records are composed with SQL functions and written by Spark's own text writer,
whose line separator is the one that ends a WARC record: any store that Spark
reaches will do, and lost tasks leave nothing behind. Each archive is one gzip
stream. A payload that another page has too is stored once; the other records
refer to it.

Reading an archive back gives a run of captures sorted by URL key and time.
The runs are dealt out by ranges of that order and merged with a loser tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starflow.llm.text_arrays import quoted
from starflow.session import materialize, run_dir

END = "\r\n\r\n"
LEAST_SHARED_BYTES = 1000
RUN_CAPTURES = 50_000  # captures sorted at once by a reading task
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.LongType()),
        T.StructField("url_key", T.StringType()),
        T.StructField("captured_at", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)


# ------------------------------------------------------------------ writing


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str, time_col: str) -> None:
    """Write one record per page to gzip-compressed archives in ``folder``.

    Among pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes,
    the one with the largest id holds the payload and the others are revisits
    of it. NULL payloads are empty; a page without id is always a response;
    line breaks and blanks in a URL are percent-encoded.
    """
    payload = F.coalesce(pages[quoted(payload_col)], F.lit(""))
    rows = pages.select(
        pages[quoted(id_col)].cast("long").alias("id"),
        pages[quoted(url_col)].alias("url"),
        F.coalesce(pages[quoted(time_col)].cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias("time"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    shared = rows.where((F.col("size") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull())
    # Written out, so that the join below sees two plain inputs and can split a digest that many pages share.
    holders = materialize(
        shared.groupBy("digest").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    known = rows.join(holders, "digest", "left")
    known.select(_record(known["holder"] != known["id"]).alias("value")).write.option("lineSep", END).option(
        "compression", "gzip"
    ).text(folder)


def _record(is_revisit: Column) -> Column:
    """A whole WARC record but for the two line breaks that end it."""
    revisit = F.coalesce(is_revisit, F.lit(False))
    urn = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">"))
    url = F.coalesce(F.col("url"), F.lit(""))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "),
        urn("id"),
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.to_utc_timestamp("time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), urn("holder"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit(END),
        block,
    )


# ------------------------------------------------------------------ reading


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive given in pieces of any size.

    Blank lines between records are skipped: a payload that ends in a line
    break leaves one more behind where a file was cut at its separators.
    """
    mark, held = END.encode(), bytearray()
    headers: dict[str, str] = {}
    need = 0  # bytes of the block and the line breaks behind it, once the headers are read
    for piece in pieces:
        held += piece
        while True:
            if not headers:
                while held.startswith(b"\r\n"):
                    del held[:2]
                end = held.find(mark)
                if end < 0:
                    break
                lines = held[:end].decode().split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
                headers = dict(line.split(": ", 1) for line in lines[1:])
                need = int(headers["Content-Length"]) + len(mark)
                del held[: end + len(mark)]
            if len(held) < need:
                break
            yield headers, bytes(held[: need - len(mark)])
            del held[:need]
            headers = {}
    if headers or held:
        raise ValueError("an archive ends within a record")


def capture(headers: dict[str, str], block: bytes) -> tuple:
    """One row of ``CAPTURE_SCHEMA``. A response's payload is measured anew and must fit its digest."""
    http, _, payload = block.partition(END.encode())
    kind, url = headers["WARC-Type"], headers["WARC-Target-URI"]
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None
    size, digest = int(http.rsplit(b": ", 1)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
    return (
        number(headers["WARC-Record-ID"]),
        size,
        digest,
        kind,
        number(headers.get("WARC-Refers-To")),
        url_key(url),
        headers["WARC-Date"],
        url,
    )


def url_key(url: str) -> str:
    """The URL with its host's parts reversed, so that pages of one domain sort together."""
    _, found, rest = url.partition("://")
    if not found:
        return url
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def order_of(row: Sequence) -> tuple:
    """URL key, time and id of a capture; one without id comes first."""
    return row[5], row[6], -1 if row[0] is None else row[0]


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, each task's as sorted runs."""
    pieces = spark.read.option("lineSep", END).text(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.encode() + END.encode() for batch in batches for text in batch.column(0).to_pylist())
        rows: list[tuple] = []
        for record in parse_records(texts):
            rows.append(capture(*record))
            if len(rows) == RUN_CAPTURES:
                yield _batch(sorted(rows, key=order_of))
                rows = []
        yield _batch(sorted(rows, key=order_of))

    return pieces.mapInArrow(run, CAPTURE_SCHEMA)


def _batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    arrow = to_arrow_schema(CAPTURE_SCHEMA)
    columns = zip(*rows, strict=True) if rows else [[]] * len(arrow)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)


# ------------------------------------------------------------------ merging


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level and row.

    Each inner node keeps the run that lost there; the winner's next row only
    plays against the losers on its way up.
    """
    size = len(runs)
    heads = [(order_of(r[0]), k) if r else None for k, r in enumerate(runs)]
    places = [0] * size
    losers = [-1] * size

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    winners = [-1] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while size and heads[winner] is not None:
        run = runs[winner]
        yield run[places[winner]]
        places[winner] += 1
        heads[winner] = (order_of(run[places[winner]]), winner) if places[winner] < len(run) else None
        node = (winner + size) // 2
        while node >= 1:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def split_runs(rows: Iterator[tuple]) -> list[list[tuple]]:
    """Cut rows into runs where the order breaks."""
    runs: list[list[tuple]] = []
    for row in rows:
        if runs and order_of(runs[-1][-1]) <= order_of(row):
            runs[-1].append(row)
        else:
            runs.append([row])
    return runs


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and id, over all partitions.

    Each task merges the sorted runs of its own range. The range covers the
    whole order, id included, so a URL captured very often is spread over tasks.
    """
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written out, so that the archives are not read again to find the ranges.
    runs = materialize(captures)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        done: list[tuple] = []
        for row in merge_runs(split_runs(rows)):
            done.append(row)
            if len(done) == RUN_CAPTURES:
                yield _batch(done)
                done = []
        yield _batch(done)

    return runs.repartitionByRange(parts, "url_key", "captured_at", F.col("page_id").asc_nulls_first()).mapInArrow(merge, CAPTURE_SCHEMA)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and return their capture history.

    The pages carry no capture time. Their ids grow with the crawl, so the id
    stands in as seconds since 1970.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").withColumn("captured_at", F.timestamp_seconds("page_id"))
    folder = run_dir(spark, "archives")
    write_archives(pages, folder, "page_id", "url", "html", "captured_at")
    return capture_history(read_captures(spark, folder))
