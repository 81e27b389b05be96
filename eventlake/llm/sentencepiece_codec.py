"""SentencePiece encoding and decoding of whole texts.

A model whose pieces hold the whitespace marker only at their start never joins
letters across a marker. Each distinct marked word (its markers and the letters
up to the next one) is therefore segmented once per worker, and a text's ids are
those of its words, joined back by position. Decoding is the library's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.chunk_table import ChunkTable, in_slices

MARKER = "▁"
# One marker or more (a space counts as one), then everything up to the next marker.
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


class MarkedWordCodec:
    """Encodes texts as the library does, word by word."""

    def __init__(self, model_file: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross a whitespace marker; encode whole texts instead")
        encode = self.processor.encode
        probe = " a  b "
        # A marker at the end of a text is a word of its own, which encode("") would not show.
        self._last_marker = encode("a ")[len(encode("a")) :]
        self.table = ChunkTable(self._segment, limit=250_000)  # about 50 MB
        if list(self.encode([probe])[0]) != encode(probe):
            raise ValueError("the model changes whitespace before it segments; encode whole texts instead")

    def _segment(self, words: list[str]) -> list[list[int]]:
        # The library puts a marker before each text, so the word goes in without its first one.
        runs = self.processor.encode([word[1:] for word in words], num_threads=1)
        return [run if len(word) > 1 else self._last_marker for word, run in zip(words, runs)]

    def encode(self, texts: list[str]) -> list:
        return self.table.encode([_MARKED_WORD.findall(" " + text) if text else [] for text in texts])

    def decode(self, ids) -> str:
        return self.processor.decode(ids.tolist())


@lru_cache(maxsize=2)
def _codec(model_file: str) -> MarkedWordCodec:
    return MarkedWordCodec(model_file)


def piece_ids(text: Column, model_file: str) -> Column:
    """A struct of ``ids`` (array of int) and ``decoded`` (the text those ids stand for)."""

    @F.pandas_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model_file)
        for texts in batches:
            for part in in_slices(texts.tolist()):
                ids = codec.encode(part)
                yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(run) for run in ids]})

    return encode_and_decode(F.coalesce(text, F.lit("")))


def encode_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, the token ids of its whole text, and the text decoded from them.

    A null text counts as empty and has no ids. Repeated rows are encoded each
    on its own; other columns are left out.
    """
    pieces = piece_ids(documents[text_column], model_file)
    return documents.select(documents[id_column], pieces.alias("_pieces")).select(id_column, "_pieces.ids", "_pieces.decoded")
