"""Byte-level BPE encoding and decoding, with long texts split over tasks.

A text longer than ``CHUNK`` characters is cut into chunks that overlap.
Tasks pre-tokenise the chunks on their own. A chunk may begin in the middle of
a pre-token, but the split pattern never looks back, so two chunks agree on
everything after the first boundary they share. The chunks of one text are
stitched there, and only then are the pieces encoded. Where an overlap holds no
shared boundary (one run of thousands of letters, say) the text is split again
from the last boundary that is sure. Short texts are encoded where they are
read, without a shuffle.

Decoding joins the raw bytes of the ids; it gives back the UTF-8 bytes of the
text exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.text import struct_udf, with_fields
from kiln.session import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 10
_CACHED = 1 << 19  # pieces that a worker remembers at a time

_codecs: dict[str, "Codec"] = {}


class Codec:
    """Encodes pieces and decodes ids by one rank file; one per worker process."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.raw = {rank: piece for piece, rank in ranks.items()}
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def of(path: str) -> "Codec":
        if path not in _codecs:
            _codecs[path] = Codec(path)
        return _codecs[path]

    def encode(self, pieces: list[str]) -> bytes:
        """The ids of pre-tokens as little-endian unsigned 32-bit integers."""
        if len(self.known) > _CACHED:
            self.known.clear()
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = array("I", self.encoding.encode_ordinary(piece)).tobytes()
        return b"".join([known[piece] for piece in pieces])

    def decode(self, ids: bytes) -> bytes:
        raw = self.raw
        return b"".join([raw[i] for i in array("I", ids)])

    def boundaries(self, text: str) -> list[int]:
        """The end of every pre-token of a chunk."""
        return [m.end() for m in self.split.finditer(text)]


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Chunk k covers ``size`` characters from k * size on, and ``overlap`` more."""
    return [text[at : at + size + overlap] for at in range(0, max(len(text), 1), size)]


def stitch(codec: Codec, parts: list[tuple[str, list[int]]], size: int = CHUNK) -> list[str]:
    """The pre-tokens of the whole text from its chunks and their own boundaries, in order."""
    text = "".join([part[:size] for part, _ in parts[:-1]] + [parts[-1][0]])
    ends: list[int] = []
    sure = 0
    for k, (part, local) in enumerate(parts):
        begin = k * size
        own = [begin + end for end in local]
        if k < len(parts) - 1:
            # What touches the end of a chunk may go on behind it, as may white space before it.
            own = [end for end in own if end < begin + len(part) - 1]
        if not k:
            ends = own
        else:
            shared = set(own).intersection(ends[-OVERLAP - 1 :])
            if sure == begin or shared:
                meet = begin if sure == begin else min(shared)
                ends = [end for end in ends if end <= meet] if ends and ends[-1] > meet else ends
                ends += [end for end in own if end > meet]
            else:
                # No common boundary: split again from the last sure one, up to the end of this chunk.
                at, until = ends[-1] if ends else 0, begin + len(part)
                for m in codec.split.finditer(text, at):
                    if m.end() >= until - 1 and k < len(parts) - 1:
                        break
                    ends.append(m.end())
        sure = ends[-1] if ends else 0
    return [text[a:b] for a, b in zip([0, *ends], ends)]


_FIELDS = {"n_tokens": "long", "ids": "binary", "decoded": "binary"}
_DIGEST = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}


def _result(codec: Codec, pieces: Iterator[list[str]], digest: bool) -> list[pa.Array]:
    n, encoded, decoded = [], [], []
    for text in pieces:
        ids = codec.encode(text)
        raw = codec.decode(ids)
        n.append(len(ids) // 4)
        encoded.append(hashlib.sha256(ids).hexdigest() if digest else ids)
        decoded.append(hashlib.sha256(raw).hexdigest() if digest else raw)
    kind = pa.string() if digest else pa.binary()
    return [pa.array(n, pa.int64()), pa.array(encoded, kind), pa.array(decoded, kind)]


def encode(df: DataFrame, ranks: str, text: str = "text", digest: bool = False) -> DataFrame:
    """Adds ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` (bytes) to every row.

    With ``digest``, ``ids_sha256`` and ``decoded_sha256`` (lower-case hex) take
    the place of the two binary columns. Null and empty texts have no tokens.
    Input columns with the new names are replaced. ``ranks`` is the path of a
    rank file that every executor can read.
    """
    fields = _DIGEST if digest else _FIELDS
    names = list(fields)
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names or c == text])
    size = F.coalesce(F.length(F.col(f"`{text}`")), F.lit(0))

    def whole(column: pa.Array) -> list[pa.Array]:
        codec = Codec.of(ranks)
        return _result(codec, (codec.split.findall(t or "") for t in column.to_pylist()), digest)

    short = with_fields(rows.where(size <= CHUNK), struct_udf(fields, whole)(F.col(f"`{text}`")), names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = chunks(content)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(found), pa.int64()), pa.array(range(len(found)), pa.int32()), pa.array(found)], names=["row", "part", "content"])

    def pretokenise(column: pa.Array) -> list[pa.Array]:
        codec = Codec.of(ranks)
        return [pa.array([codec.boundaries(t) for t in column.to_pylist()], pa.list_(pa.int32()))]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks)
        for batch in batches:
            parts = ([(p["content"], p["ends"]) for p in row] for row in batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *_result(codec, (stitch(codec, p) for p in parts), digest)], names=["row", *names])

    # Equal texts share a number, their chunks and their result.
    numbered = rows.where(size > CHUNK).withColumn("_row", F.xxhash64(F.col(f"`{text}`")))
    parts = numbered.select("_row", F.col(f"`{text}`")).mapInArrow(cut, "row long, part int, content string")
    # Chunks of one text go to different tasks to be split.
    parts = with_fields(parts.dropDuplicates(["row", "part"]), struct_udf({"ends": "array<int>"}, pretokenise)(F.col("content")), ["ends"])
    texts = parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("part", "content", "ends"))).alias("parts"))
    done = texts.mapInArrow(join, "row long," + ",".join(f"{name} {kind}" for name, kind in fields.items())).withColumnRenamed("row", "_row")
    long = numbered.select("_row", *[F.col(f"`{c}`") for c in rows.columns if c not in names]).join(done, "_row").drop("_row")
    return short.unionByName(long)


def tokens_job(spark, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode(read_table(spark, tables, "documents").select("doc_id", "text"), ranks, digest=True).drop("text")
