"""Token ids in compact binary files, one wavelet matrix per shard.

A shard file holds the ids of consecutive documents as a wavelet matrix: one plane
of bits for each bit of an id, each plane ordered by the bits above it. Counts of
set bits then answer, from the one file, which id stands at a position, how often
an id occurs before it, and where its k-th occurrence is. The planes are
compressed; the layout is

    8 bytes   magic, with the version
    4 x u64   ids, documents, bits of an id, length of the compressed part
    zstd of:  documents x i64 ids of the documents (the least i64: none)
              documents x u64 end of each document in the shard
              planes, ids / 8 bytes each, rounded up, highest bit first

all little-endian.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm.chunk_table import ChunkTable, in_slices
from eventlake.llm.stored import stored
from eventlake.session import run_dir

_MAGIC = b"WAVETOK1"
_NO_ID = -(2**63)  # stands for a null document id


def _narrowest(bits: int) -> type:
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of ids as planes of bits, with counting and lookup."""

    def __init__(self, planes: list[np.ndarray], length: int):
        self.planes, self.length = planes, length  # planes: packed bits, highest first

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ids = [], ids.astype(_narrowest(bits))
        for bit in range(bits - 1, -1, -1):
            ones = (ids & (1 << bit)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, len(ids))

    @cached_property
    def _ones(self) -> list[np.ndarray]:
        """Per plane, the set bits before each position."""
        counts = []
        for plane in self.planes:
            before = np.zeros(self.length + 1, np.int32)
            np.cumsum(np.unpackbits(plane, count=self.length, bitorder="little"), out=before[1:], dtype=np.int32)
            counts.append(before)
        return counts

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for before in self._ones:
            ones = before[at]
            bit = before[at + 1] - ones
            at = np.where(bit == 1, self.length - before[-1] + ones, at - ones)
            ids = ids << 1 | bit
        return ids

    def all_ids(self) -> np.ndarray:
        """The whole sequence, by undoing the planes from the last to the first."""
        ids = np.zeros(self.length, _narrowest(len(self.planes)))
        for depth, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            zeros = self.length - int(np.count_nonzero(ones))
            back = np.empty_like(ids)
            back[~ones], back[ones] = ids[:zeros], ids[zeros:] | 1 << depth
            ids = back
        return ids

    def _bits(self, token: int) -> Iterator[tuple[np.ndarray, int]]:
        for k, before in enumerate(self._ones):
            yield before, token >> (len(self.planes) - 1 - k) & 1

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        if token >> len(self.planes):
            return 0
        start = 0
        for before, bit in self._bits(token):
            zeros = self.length - int(before[-1])
            start, end = (zeros + int(before[x]) if bit else x - int(before[x]) for x in (start, end))
        return end - start

    def select(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` of ``token``, from 0."""
        if not 0 <= k < self.rank(token, self.length):
            raise IndexError(f"token {token} has no occurrence {k}")
        at, path = 0, list(self._bits(token))
        for before, bit in path:
            at = self.length - int(before[-1]) + int(before[at]) if bit else at - int(before[at])
        at += k
        for before, bit in reversed(path):
            zeros = self.length - int(before[-1])
            if bit:  # the position whose set bit is number at - zeros
                at = int(np.searchsorted(before, at - zeros + 1)) - 1
            else:
                at = int(np.searchsorted(np.arange(self.length + 1) - before, at + 1)) - 1
        return at


def pack_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """The bytes of a shard file."""
    matrix = WaveletMatrix.build(ids, bits)
    parts = [doc_ids.astype("<i8").tobytes(), np.cumsum(lengths).astype("<u8").tobytes(), *(p.tobytes() for p in matrix.planes)]
    body = zstandard.compress(b"".join(parts), 1)
    return _MAGIC + struct.pack("<4Q", len(ids), len(doc_ids), bits, len(body)) + body


def unpack_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """The documents' ids, their ends, and the wavelet matrix of a shard file."""
    if data[:8] != _MAGIC:
        raise ValueError("this is no token shard")
    length, documents, bits, size = struct.unpack("<4Q", data[8:40])
    body = zstandard.decompress(data[40 : 40 + size])
    width = (length + 7) // 8
    planes = [np.frombuffer(body, np.uint8, width, 16 * documents + k * width) for k in range(bits)]
    return np.frombuffer(body, "<i8", documents), np.frombuffer(body, "<u8", documents, 8 * documents), WaveletMatrix(planes, length)


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, each distinct word once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.bits = max(vocabulary.values()).bit_length()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._cores: dict[str, list[int]] = {}
        self.table = ChunkTable(self._segment)

    def _segment(self, chunks: list[str]) -> list[list[int]]:
        has_special = self._special.search
        # Full stops and commas after a letter are words of their own, so "so," is "so" and ",".
        split = []
        for chunk in chunks:
            core = chunk.rstrip(".,")
            # Lower-cased, a letter may end in a mark, which joins what follows.
            core = core if core[-1:].lower()[-1:].isalpha() else chunk
            lower = core.lower() if core.isascii() else core
            # The strings of special tokens count only as they are written, so a word that has one in any case stays whole.
            split.append((chunk, "") if has_special(lower) else (lower, chunk[len(core) :]))
        runs = self._words(list(dict.fromkeys(part for pair in split for part in pair)))
        return [runs[core] + runs[tail] for core, tail in split]

    def _words(self, words: list[str]) -> dict[str, list[int]]:
        """Words of letters alone go through the library as one text, cut again where its ids end a word."""
        plain = [word for word in words if word.isalpha()]
        other = [word for word in words if not word.isalpha()]
        ids = np.array(self._encode([" ".join(plain)])[0], np.int64)
        cuts = np.flatnonzero(self._ends[ids]) + 1
        if len(cuts) == len(plain):
            bounds, ids = [0, *cuts.tolist()], ids.tolist()
            runs = {word: ids[a:b] for word, a, b in zip(plain, bounds, bounds[1:])}
        else:  # a letter that the tokenizer writes with a mark ends a word early
            runs = dict(zip(plain, self._encode(plain)))
        return runs | dict(zip(other, self._encode(other)))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.table.encode([text.replace("\n", " ").split(" ") for text in texts])


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, shard_ids: int = 4_000_000) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``doc_id``.

    Returns one row per shard file, ``path``, ``partition``, ``shard`` and
    ``n_ids``; (partition, shard) is the order of the files. A null text counts
    as empty; rows without an id come first; rows that repeat an id stand together.
    A shard closes at ``shard_ids`` ids, so memory follows neither the size of a
    partition nor the number of documents. A task that runs again writes new files;
    only those that the returned table names belong to the result.
    """
    target = folder or run_dir(documents.sparkSession, "tokens")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        bits = max(tokenizer.bits, int(end_id).bit_length())
        doc_ids, runs, shard, size = [], [], 0, 0

        def close() -> pd.DataFrame:
            path = f"{target}/{uuid.uuid4().hex}.tokens"
            store, name = fs.FileSystem.from_uri(path)
            store.create_dir(name.rpartition("/")[0], recursive=True)
            lengths = np.fromiter(map(len, runs), np.int64, len(runs))
            with store.open_output_stream(name, compression=None) as out:
                out.write(pack_shard(np.array(doc_ids, np.int64), lengths, np.concatenate(runs), bits))
            return pd.DataFrame({"path": [path], "partition": [partition], "shard": [shard], "n_ids": [size]})

        for rows in batches:
            partition = int(rows["partition"].iloc[0]) if len(rows) else 0
            at = 0
            for texts in in_slices(rows["text"].tolist()):
                for ids in tokenizer.encode(texts):
                    runs.append(np.append(ids, np.int32(end_id)))
                    doc_ids.append(rows["doc_id"].iat[at])
                    at, size = at + 1, size + len(runs[-1])
                    if size >= shard_ids:
                        yield close()
                        doc_ids, runs, shard, size = [], [], shard + 1, 0
        if runs:
            yield close()

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text", F.spark_partition_id().alias("partition"))
    )
    return stored(ordered.mapInPandas(write, "path string, partition int, shard int, n_ids long"), "token-shards")


def read_token_files(shards: DataFrame) -> DataFrame:
    """The documents of the shard files that ``write_token_files`` returned.

    Per document: ``doc_id``, ``start`` (ids in all documents before it) and
    ``ids``, its ids as little-endian unsigned 32-bit integers.
    """
    order = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, so one task can add them up.
    placed = shards.select("path", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["start"]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    doc_ids, ends, matrix = unpack_shard(stream.read())
                ids, ends = matrix.all_ids().astype("<u4"), ends.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), 5_000):
                    part = slice(at, at + 5_000)
                    texts = [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])]
                    found = pd.Series(doc_ids[part]).astype("Int64").mask(doc_ids[part] == _NO_ID)
                    yield pd.DataFrame({"doc_id": found, "start": starts[part] + first, "ids": texts})

    # One file for each task: Spark would put the few short rows of this table together.
    return placed.repartition(max(1, shards.count())).mapInPandas(read, "doc_id long, start long, ids binary")
