"""Token ids as length-delimited binary records, with an index for shuffled reads.

A data file is a run of records, each framed so that a reader can skip it, check it and
find the next one:

    length    8 bytes   length of the payload, little-endian
    check     4 bytes   masked CRC-32 of the 8 length bytes
    payload             document id (8 bytes, signed), then the token ids
    check     4 bytes   masked CRC-32 of the payload
    end       1 byte    a line feed

Token ids take 2 bytes each if the whole vocabulary fits, else 4. Spark's own text
writer puts the frames into files, so files appear only when their task has succeeded
and any file system that Spark knows will do. The index is a Parquet table beside the
data: which bytes of which file hold a document, and its place in the whole token
stream.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table
from tickerflow.llm.encoding import encoder, tokenizer_file
from tickerflow.session import fresh_path

END_ID = 0
#: Documents are dealt to files by about this many bytes of text.
FILE_BYTES = 24 << 20
#: Bytes of text that are encoded at a time, but for longer texts.
BLOCK_BYTES = 4 << 20
#: Written for a NULL document id.
NO_ID = -(1 << 63)

_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")


class CorruptRecord(ValueError):
    """A record whose length or payload does not match its checksum."""


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and offset, so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A record without its closing line feed, which the writer adds."""
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, _CHECK.pack(masked_crc(length)), payload, _CHECK.pack(masked_crc(payload)))
    )


def records(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, payload) of every record in ``data``; raises CorruptRecord on damage."""
    at = 0
    while at < len(data):
        if at + _HEAD.size > len(data):
            raise CorruptRecord(f"cut off at byte {at}")
        length, check = _HEAD.unpack_from(data, at)
        start, end = at + _HEAD.size, at + _HEAD.size + length
        if masked_crc(data[at : at + 8]) != check or end + 5 > len(data):
            raise CorruptRecord(f"bad length at byte {at}")
        payload = data[start:end]
        if masked_crc(payload) != _CHECK.unpack_from(data, end)[0]:
            raise CorruptRecord(f"bad payload at byte {at}")
        yield at, payload
        at = end + 5


def _id_type(tokenizer: str) -> str:
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    return "<u2" if len(vocabulary) <= 1 << 16 else "<u4"


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text of ``documents`` (doc_id, text) and write the data files.

    Each document's ids are followed by an end id; a NULL text has just that. Files and
    the records in them are in ascending order of doc_id, NULL first.
    """
    id_type = _id_type(tokenizer)
    content = tokenizer

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).ids
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
            block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                part = batch.slice(start, end - start)
                doc_ids, texts = (column.to_pylist() for column in part.columns)
                frames = [
                    frame(
                        struct.pack("<q", NO_ID if doc_id is None else doc_id)
                        + np.append(ids, END_ID).astype(id_type).tobytes()
                    )
                    for doc_id, ids in zip(doc_ids, encode(texts))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (
        ordered.repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(framed, "frame binary")
        .select(F.col("frame").cast("string").alias("value"))
        .write.option("lineSep", "\n")
        .text(path)
    )


def _read(id_type: str):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"]):
                found = []
                for offset, payload in records(data):
                    doc_id = struct.unpack_from("<q", payload)[0]
                    ids = np.frombuffer(payload, id_type, offset=8).astype("<u4")
                    found.append(
                        (
                            path,
                            offset,
                            len(payload) + 17,
                            None if doc_id == NO_ID else doc_id,
                            len(ids),
                            zlib.crc32(ids),
                        )
                    )
                yield pd.DataFrame(
                    found,
                    columns=["file", "offset", "length", "doc_id", "n_tokens", "ids_crc32"],
                ).astype({"doc_id": "Int64"})

    return rows


def write_index(spark: SparkSession, data: str, path: str, tokenizer: str) -> DataFrame:
    """Read the data files back, check every record and write where each one lies.

    Returns the index: file, offset, length, doc_id, start, n_tokens, ids_crc32.
    ``start`` counts the ids of all documents before it.
    """
    located = f"{path}/located"
    spark.read.format("binaryFile").load(data).select("path", "content").mapInPandas(
        _read(_id_type(tokenizer)),
        "file string, offset long, length long, doc_id long, n_tokens long, ids_crc32 long",
    ).write.parquet(located)
    found = spark.read.parquet(located)
    # Part files are numbered in the order of their document ids. From 100,000 on the
    # numbers get longer, so names don't sort like numbers.
    number = F.regexp_extract("file", r"part-([0-9]+)[^/]*\z", 1).cast("long")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("file").orderBy("offset")
    index = found.join(files, "file").select(
        "file",
        "offset",
        "length",
        "doc_id",
        (F.col("earlier") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return the index made from reading them."""
    tokenizer = tokenizer_file()
    target = fresh_path(spark, "tokens")
    write_token_files(corpus_table(spark, data_dir, "documents"), f"{target}/data", tokenizer)
    return write_index(spark, f"{target}/data", target, tokenizer)
