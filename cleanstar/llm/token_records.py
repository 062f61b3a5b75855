"""Token ids in length-delimited binary record files with a separate offset index.

A record holds one document's token ids as little-endian unsigned integers, 2 bytes each
when the vocabulary allows and 4 otherwise, framed like this:

    length    8 bytes  payload bytes, little-endian
    checksum  4 bytes  masked CRC-32 of the length
    payload
    checksum  4 bytes  masked CRC-32 of the payload

The mask rotates a checksum right by 15 bits and adds 0xA282EAD8, so that a checksum
stored inside a payload doesn't check itself. CRC-32 is the one of zlib.

Documents are range-partitioned by id, so file after file holds them in ascending order.
Each task writes a file under a name of its own, and the index, written through Spark's
commit protocol, names the files of the tasks that succeeded. Files left by a failed or
repeated attempt are thus never read. Readers may take records in any order from the
index, one range read each.

Null texts count as empty: such a record holds only the end id. Null ids come first.
Rows with equal ids each get a record.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanstar.session import scratch_dir

FRAME_BYTES = 16
# Distinct words whose ids a worker remembers, also from task to task, before it starts anew.
REMEMBERED_WORDS = 500_000
# New words encoded in one call; longer calls take more time per word.
LEARNED_TOGETHER = 50
INDEX = "shard int, file string, position long, doc_id long, at long, bytes long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(data: bytes, at: int = 0) -> tuple[bytes, int]:
    """The payload of the record at ``at`` and the place of the next one; ValueError if damaged."""
    length = data[at : at + 8]
    if len(length) < 8 or data[at + 8 : at + 12] != struct.pack("<I", masked_crc(length)):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + struct.unpack("<Q", length)[0]
    payload = data[at + 12 : end]
    if data[end : end + 4] != struct.pack("<I", masked_crc(payload)):
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + 4


def open_store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else "file://" + os.path.abspath(folder.removeprefix("file:")))


class WordEncoder:
    """Encodes texts, each distinct word (split at ASCII white space, A-Z in lower case) only once."""

    def __init__(self, path: str, by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model, self.by_word = Tokenizer.from_file(path), by_word
        self.width = np.uint16 if self.model.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode new words as one text and cut its ids at the words' ends."""
        for i in range(0, len(words), LEARNED_TOGETHER):
            part = words[i : i + LEARNED_TOGETHER]
            texts = [w.decode("utf-8") for w in part]
            found = self.model.encode(" ".join(texts), add_special_tokens=False)
            ids = np.array(found.ids, self.width)
            starts = np.array([a for a, _ in found.offsets], np.int64)
            ends = np.cumsum([len(t) + 1 for t in texts])
            cuts = np.searchsorted(starts, ends).tolist()
            last = 0
            for word, cut in zip(part, cuts):
                self.known[word] = ids[last:cut].tobytes()
                last = cut

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            found = (self.model.encode(t, add_special_tokens=False).ids for t in texts)
            return [np.array(ids, self.width).tobytes() for ids in found]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        split = [t.encode("utf-8").lower().split() for t in texts]
        found = [list(map(known.get, words)) for words in split]
        new = {w for words, ids in zip(split, found) if None in ids for w, x in zip(words, ids) if x is None}
        if new:
            self.learn(list(new))
            found = [[known[w] if x is None else x for w, x in zip(*z)] if None in z[1] else z[1] for z in zip(split, found)]
        return [b"".join(ids) for ids in found]


@lru_cache(maxsize=1)
def worker_encoder(path: str, by_word: bool) -> WordEncoder:
    """The Python worker's encoder, which its next task finds with the words learned so far."""
    return WordEncoder(path, by_word)


def write_token_records(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1, by_word: bool = False
) -> DataFrame:
    """Write the records of (doc_id, text) rows under ``folder`` and return their offset index.

    ``tokenizer_path`` must exist on every worker. ``by_word`` may be set for tokenizers
    that drop white space and case, whose words are encoded alike in any text: repeated words
    then cost a lookup. The index is stored at ``<folder>/index``, the files in
    ``<folder>/records``. The folder must be new.
    """
    records = f"{folder.rstrip('/')}/records"
    store, path = open_store(records)
    store.create_dir(path, recursive=True)
    kinds = {"int": pa.int32(), "string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in INDEX.split(", "))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encoder = worker_encoder(tokenizer_path, by_word)
        end = np.array([end_id], encoder.width).tobytes()
        size = len(end)
        name = f"{shard:06d}-{uuid.uuid4().hex}.rec"
        store, path = open_store(records)
        at = position = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for i in range(0, len(ids), 256):
                    rows = []
                    for doc_id, payload in zip(ids[i : i + 256], encoder.encode([t or "" for t in texts[i : i + 256]])):
                        data = frame(payload + end)
                        out.write(data)
                        rows.append((shard, name, position, doc_id, at, len(data), len(payload) // size + 1))
                        at += len(data)
                        position += 1
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = f"{folder.rstrip('/')}/index"
    ordered.mapInArrow(write, INDEX).write.parquet(index)
    return docs.sparkSession.read.schema(INDEX).parquet(index)


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record, read and checked from the files.

    ``start`` counts the ids of all records before it, and ``ids_crc32`` covers the ids as
    little-endian unsigned 32-bit integers. One task reads a file by steps; the files'
    totals, one row each, are summed to give each file its start.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder.rstrip('/')}/index")
    records = f"{folder.rstrip('/')}/records"
    totals = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("_sum"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast("long").alias("base"))
    listed = index.join(files, "file").select("file", "base", "position", "doc_id", "bytes", "n_tokens")
    # Neighbouring records share a task, so that a file is read in few steps.
    listed = listed.repartition("file").sortWithinPartitions("file", "position")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_store(records)
        name, source, start = None, None, 0
        for batch in batches:
            out = []
            columns = (batch[c].to_pylist() for c in ("file", "base", "doc_id", "bytes", "n_tokens"))
            for file, base, doc_id, size, n in zip(*columns):
                if file != name:
                    name, start = file, base
                    source = fs.open_input_stream(f"{path}/{file}", buffer_size=1 << 22)
                payload, _ = unframe(source.read(size))
                ids = np.frombuffer(payload, f"<u{len(payload) // n}").astype("<u4")
                out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                start += len(ids)
            columns = zip(*out) if out else ([], [], [], [])
            names = ["doc_id", "start", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_and_read(docs: DataFrame, tokenizer_path: str, by_word: bool = True) -> DataFrame:
    """Write the records under the session's shared folder and return what the files hold."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "token-records")
    write_token_records(docs, tokenizer_path, folder, by_word=by_word)
    return read_token_records(spark, folder)
