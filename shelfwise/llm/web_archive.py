"""WARC archives with a Zstandard dictionary of their own.

An archive file starts with a skippable frame that holds a dictionary built from the file's
first records; every record follows as a frame of its own, compressed with that dictionary.
Single records stay readable, and small pages compress as if they shared one stream.

Pages with equal payloads are stored once: the one with the largest ``page_id`` is the
response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared_files import read_whole, write_whole
from shelfwise.session import new_table_path, write_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 4 << 20  # records held back to build the dictionary from
ARCHIVE_BYTES = 32 << 20  # compressed; bounds what a task holds in memory
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_name(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else int(page_id)}>"


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    header = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_name(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        header |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_name(refers_to)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary_for(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the records; where they are too few to train on, their own beginnings."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:1 << 17] for r in records], d=8, k=256)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(r[:4096] for r in records)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archives(records: Iterator[bytes]) -> Iterator[tuple[bytes, int]]:
    """Whole archive files, each with its number of records, from a stream of records."""
    records, held = iter(records), []
    while True:
        held, size = [], 0
        for item in records:
            held.append(item)
            size += len(item)
            if size >= SAMPLE_BYTES:
                break
        if not held:
            return
        dictionary = dictionary_for(held)
        stored = zstandard.ZstdCompressor(level=3).compress(dictionary.as_bytes())
        press = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        out, count = bytearray(struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored), len(held)
        for item in held:
            out += press.compress(item)
        while len(out) < ARCHIVE_BYTES and (item := next(records, None)) is not None:
            out += press.compress(item)
            count += 1
        yield bytes(out), count


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdDecompressor().decompress(data[8:8 + size])
    trained = dictionary[:4] == b"\x37\xa4\x30\xec"
    expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT))
    view, at = memoryview(data), 8 + size
    while at < len(data):
        frame, parts = expand.decompressobj(), []
        while not frame.eof:
            piece = view[at:at + (1 << 16)]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), block[:-4]


def write_archives(pages: DataFrame, date: str, least_bytes: int = 1000, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives and return their list: ``path, records``.

    A null ``html`` is an empty payload. Payloads under ``least_bytes`` are always stored. Rows that share the largest
    ``page_id`` of a payload are all responses. Only listed files count: one that a lost task left behind is not read.
    """
    spark = pages.sparkSession
    folder = folder or new_table_path(spark, "web_archive")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    records = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda x: None if pd.isna(x) else int(x)
        stream = (record(whole(i), url, data, digest, whole(to), date) for batch in batches
                  for i, url, data, digest, to in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))))
        for data, count in archives(stream):
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_whole(path, data)
            yield pd.DataFrame({"path": [path], "records": [count]})

    return write_table(records.mapInPandas(write, "path string, records bigint"), new_table_path(spark, "archive_list"))


def read_archives(listed: DataFrame) -> DataFrame:
    """One row per record of the listed archives: page, full payload's size and digest, kind, and the page referred to.

    Size and digest of a response are those of the payload as stored; a revisit has none, so its headers tell them.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = []
                for header, block in read_records(read_whole(path)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if header["WARC-Type"] == "revisit":
                        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
                        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
                    else:
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((page_of(header["WARC-Record-ID"]), size, digest, header["WARC-Type"], page_of(header.get("WARC-Refers-To"))))
                frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    paths = listed.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInPandas(read, RECORDS)
