"""Web pages as WARC archives, compressed record by record with a shared Zstandard dictionary.

Pages of one site repeat their markup, which a record compressed alone can't make use of. A dictionary built from
a bounded sample of the archived pages mends that: it stands in a skippable frame at the start of every archive
file, and each record is a frame of its own that can be read without the others. Records are divided by empty
skippable frames, which decoders pass over. Spark takes them for line ends, so that it writes archives to any file
system, and reads large ones in parts.

Of pages with equal payloads that are long enough, the one with the smallest id is stored in full; the others become
revisit records, which refer to it and keep only the payload's size and digest.

Nulls and odd rows: a null page is an empty payload and a null url is left out. A page whose id is null is stored in
full unless it repeats one that has an id. Rows that share the smallest id are all stored in full. White space and
control characters in a url are percent-encoded. Other columns are ignored; an empty table gives no archive files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.lookup import fits_broadcast
from starforge.session import run_folder, stage

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
# A skippable frame without content.
DIVIDER = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 112 << 10
# The dictionary is built from about this many pages, twice as many at most, and at most this much of each.
SAMPLED_PAGES = 2000
SAMPLED_BYTES = 8 << 10
BATCH_BYTES = 4 << 20
# Copies of one payload are spread over this many tasks.
SALTS = 32
UNSAFE = re.compile(r"[\x00-\x20\x7f]")

READ_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{digest if page_id is None else page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record; with ``first``, the id of the page that holds the same payload, a revisit."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = answer if first is not None else answer + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url and UNSAFE.sub(lambda c: quote(c[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if first is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if first is None else record_id(first, digest),
        "Page-ID": page_id,
        "Refers-To-Page-ID": first,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def header_fields(block: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields at the start of a block, after its first line, and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), rest


def parsed_record(record: bytes) -> tuple:
    """The columns of ``READ_SCHEMA``; size and digest are taken from the payload where the record holds it."""
    fields, rest = header_fields(record)
    answer, payload = header_fields(rest[: int(fields["Content-Length"])])
    kind, page_id, first = fields["WARC-Type"], fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
    if kind == "revisit":
        size, digest, payload = int(answer["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return page_id and int(page_id), fields.get("WARC-Target-URI"), kind, first and int(first), size, digest, payload


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows whose last value is their bulk, in record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 100
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def built_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from pages chosen by a hash of their payload's digest; empty if there are too few."""
    one_of = pages.count() // SAMPLED_PAGES + 1
    chosen = pages.where((F.col("payload_bytes") > 0) & (F.pmod(F.xxhash64("digest"), F.lit(one_of)) == 0))
    starts = chosen.select("digest", F.substring("payload", 1, SAMPLED_BYTES).alias("start")).dropDuplicates(["digest"])
    texts = [bytes(r.start) for r in starts.limit(2 * SAMPLED_PAGES).collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, texts)) // 8), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``digest`` and ``first``, the smallest id, of payloads that several pages share."""
    long_enough = pages.where(F.col("payload_bytes") >= least_bytes)
    shared = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
    return shared.where("pages > 1 and first is not null").select("digest", "first")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, date: dt.datetime | None = None) -> None:
    """Write one record for each row of ``pages`` (``page_id, url, html``) into new archive files under ``path``."""
    written = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload"))
    firsts = stage(first_copies(rows, least_bytes), f"{run_folder(pages.sparkSession, 'copies')}/firsts")
    dictionary = built_dictionary(rows)
    if fits_broadcast(firsts):
        known = rows.join(F.broadcast(firsts), "digest", "left")
    else:
        salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
        known = salted.join(firsts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).cast("long")), ["digest", "salt"], "left")
    divider = DIVIDER.encode()

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None

        def frames() -> Iterator[tuple[bytes]]:
            opened = not dictionary
            for batch in batches:
                for page in zip(*[batch.column(c) for c in ("page_id", "url", "payload", "digest", "first")]):
                    if not opened:
                        yield (DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary,)
                        opened = True
                    page_id, url, payload, digest, first = (v.as_py() for v in page)
                    record = warc_record(page_id, url, payload, digest, None if first == page_id else first, written)
                    # Should a frame happen to hold the divider, another level gives other bytes.
                    tried = (zstandard.ZstdCompressor(level, dict_data=shared).compress(record) for level in range(3, 20))
                    yield (next(frame for frame in tried if divider not in frame),)

        return in_batches(frames(), pa.schema([("frame", pa.binary())]))

    frames = known.select("page_id", "url", "payload", "digest", "first").mapInArrow(compress, "frame binary")
    # All of a task's frames go to one file, behind its dictionary.
    frames.select(F.col("frame").cast("string")).write.options(lineSep=DIVIDER, maxRecordsPerFile=0).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives that one ``write_archives`` left under ``path``, in the columns of ``READ_SCHEMA``."""
    frames = spark.read.option("lineSep", DIVIDER).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    leading = frames.where(is_dictionary).first()  # found at once, since every file starts with it
    dictionary = bytes(leading.frame)[8:] if leading else b""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        return in_batches((parsed_record(reader.decompress(f.as_py())) for batch in batches for f in batch.column("frame")), schema)

    return frames.where(~is_dictionary).mapInArrow(parse, READ_SCHEMA)
