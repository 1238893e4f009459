"""Token ids of documents in framed binary files, with an offset index for shuffled reads.

A file is a run of records in ascending document order. Each record is

    length of the payload     8 bytes, little-endian
    checksum of the length    4 bytes
    payload                   document id (8 bytes), width of an id (1 byte), the ids
    checksum of the payload   4 bytes
    line feed                 1 byte

Checksums are CRC-32, rotated and shifted so that a stored checksum never equals that of
data which contains it. The index is a Parquet table beside the files, made by reading
them back: document, file, byte offset, number of ids, their checksum, and the ids before
them in the file. With it a reader jumps to any record. Both are written by Spark's own
writers, so they commit whole or not at all and may live in any store.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from pledgeflow.session import scratch_path
from pledgeflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Text bytes meant for one file; a file is read as one value.
FILE_TEXT_BYTES = 16_000_000
#: Words whose ids a worker remembers at most; words first met later are encoded in each text.
REMEMBERED_WORDS = 500_000

_LENGTH, _CHECK, _HEADER = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<qB")
_NO_ID = 0x80


def masked_checksum(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """``payload`` as one record, without the line feed that the writer puts after it."""
    length = _LENGTH.pack(len(payload))
    return b"".join((length, _CHECK.pack(masked_checksum(length)), payload, _CHECK.pack(masked_checksum(payload))))


def read_record(data: bytes | memoryview, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """(document id, token ids, offset of the next record) of the record at ``offset``.

    Raises ValueError if a checksum does not fit, as in a damaged or cut file.
    """
    body = offset + 12
    length = bytes(data[offset : offset + 8])
    if len(data) < body or _CHECK.unpack_from(data, offset + 8)[0] != masked_checksum(length):
        raise ValueError(f"damaged record length at byte {offset}")
    end = body + _LENGTH.unpack(length)[0]
    payload = data[body:end]
    if len(data) < end + 5 or _CHECK.unpack_from(data, end)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, width = _HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width & ~_NO_ID}", offset=_HEADER.size)
    return None if width & _NO_ID else doc_id, ids, end + 5


class WordEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each frequent word once.

    The tokenizer never merges across a single space between two other characters, so the
    ids of a text are those of its first word followed by those of every later word with
    its space. The words of a text that are not yet known are encoded together; a token
    that begins with a space begins a word. Texts with other white space beside a space go
    through the tokenizer whole.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._begins_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        space = self._tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self._begins_word[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith(space)]] = True
        self.width = 2 if len(self._begins_word) <= 1 << 16 else 4
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, f"<u{self.width}")

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        new = list(set(rest).difference(self._known))
        if not first or first[-1].isspace() or any(not word or word[0].isspace() or word[-1].isspace() for word in new):
            return self._ids(text).tobytes()
        ids = self._ids(" ".join([first, *new]))
        packed = ids.tobytes()
        cuts = [*(np.flatnonzero(self._begins_word[ids]) * self.width).tolist(), len(packed)]
        self._known |= {word: packed[start:end] for word, (start, end) in zip(new, pairwise(cuts), strict=True)}
        out = packed[: cuts[0]] + b"".join(map(self._known.__getitem__, rest))
        if len(self._known) > REMEMBERED_WORDS:
            for word in new:
                del self._known[word]
        return out


@cache
def _encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(tokenizer_path)


def _record(doc_id: int | None, text: str | None, encoder: WordEncoder) -> bytes:
    header = _HEADER.pack(doc_id or 0, encoder.width | (_NO_ID if doc_id is None else 0))
    return frame(header + encoder.encode(text or "") + END_ID.to_bytes(encoder.width, "little"))


def _records(doc_id: Column, text: Column, tokenizer_path: str) -> Column:
    @F.arrow_udf("binary")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            encoder = _encoder(tokenizer_path)
            yield pa.array((_record(i.as_py(), t.as_py(), encoder) for i, t in zip(ids, texts, strict=True)), pa.binary())

    return encode(doc_id, text)


_FIELDS = ("doc_id", "offset", "n_tokens", "ids_crc32", "before")


def _summaries(content: memoryview) -> list[dict]:
    offset, before, rows = 0, 0, []
    while offset < len(content):
        doc_id, ids, after = read_record(content, offset)
        rows.append(dict(zip(_FIELDS, (doc_id, offset, len(ids), zlib.crc32(ids.astype("<u4")), before), strict=True)))
        offset, before = after, before + len(ids)
    return rows


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in ``folder``: file, doc_id, offset, n_tokens, ids_crc32 and ``before``, the ids before it in its file."""

    @F.arrow_udf("array<struct<" + ",".join(f"{name}:bigint" for name in _FIELDS) + ">>")
    def parse(contents: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in _FIELDS]))
        return pa.array((_summaries(memoryview(content.as_buffer())) for content in contents), kind)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(name.alias("file"), F.explode(parse("content")).alias("record")).select("file", "record.*")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text and write ``folder/records`` and ``folder/index``.

    A null or empty text has only the end id. Repeated ids are all written, next to each
    other; a null id comes first. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(size // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    # The text writer stores the bytes as they are and ends each record with a line feed.
    record = _records(F.col("doc_id"), F.col("text"), tokenizer_path)
    ordered.select(record.cast("string").alias("record")).write.text(f"{folder}/records")
    scan_records(spark, f"{folder}/records").write.parquet(f"{folder}/index")


def token_starts(index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record; ``start`` counts the ids before it in all files.

    The numbers in the names of the files follow the order of the documents. They are
    compared as numbers, as large ones have more digits.
    """
    # One row for each file.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    part, piece = (F.regexp_extract("file", pattern, 1).try_cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)[^-]*$"))
    earlier = Window.orderBy(part, piece, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return index.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's place and checksum."""
    folder = scratch_path(spark, "token-files")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, data_dir, "documents"), folder, os.path.join(tokenizer_dir, TOKENIZER_FILE))
    return token_starts(spark.read.parquet(f"{folder}/index"))
