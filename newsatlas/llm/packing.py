"""Cut token sequences into power-of-two pieces, so that no training sequence mixes documents.

A document of n tokens becomes n // size full pieces and one piece for each binary digit
of the rest. Every piece is a sequence of its own, so there is no padding and no attention
across documents. Batches are formed from sequences of equal length (``length``), for
which ``write_buckets`` lays the pieces out in one folder per length.
"""

import os
import unicodedata
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import CACHE_WORDS, map_text
from newsatlas.llm.token_counts import byte_letters


ship_by_value(__name__)


class WordEncoder:
    """Token ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its space-separated parts in turn, so each
    distinct part is encoded once. A part that is a plain word, with or without a full stop
    or comma, goes straight to the tokenizer's BPE model; all others take its whole course.
    Raises ValueError for a tokenizer of which this doesn't hold.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}
        self.letters = dict(enumerate(byte_letters()))
        self.marks = {mark: self._whole([mark])[0] for mark in ".,"}
        sample = "Ab \n über, naïve."
        if self.encode([sample]) != self._whole([sample]):
            raise ValueError("the tokenizer must lower-case words and drop white space between them")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split) - self.parts.keys()
        if len(self.parts) + len(new) > CACHE_WORDS:
            self.parts, self.words = {"": b""}, {}
            new = set().union(*split) - self.parts.keys()
        others = []
        for part in new:
            mark = self.marks.get(part[-1], b"")
            word = part[:-1] if mark else part
            word = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
            if word.isalpha() and "Σ" not in part:  # its lower case depends on the letters around
                self.parts[part] = (self.words.get(word) or self._word(word)) + mark
            else:
                others.append(part)
        self.parts.update(zip(others, self._whole(others)))
        return [b"".join(map(self.parts.__getitem__, parts)) for parts in split]

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in encoded]

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        ids = self.words[word] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return ids


def binary_pieces(tokens: int, size: int) -> list[int]:
    """Piece lengths of a document: full sequences first, then falling powers of two."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << k for k in range(size.bit_length(), -1, -1) if rest >> k & 1]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of all documents, each one a training sequence.

    ``size``, the longest sequence, must be a power of two. ``end_id`` closes every
    document, so a null or empty text gives one piece of one token. Returns the key,
    ``start`` (the document's tokens before the piece), ``length``, ``ids`` (the piece's
    token ids, little-endian unsigned 32-bit), ``doc_tokens``, a unique ``sequence_id`` and
    ``offset`` (0: the piece opens its sequence). Rows with equal or null keys are packed
    each for itself; other columns are left out.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encoder = WordEncoder(definition)

        def step(part: pa.RecordBatch) -> dict:
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, data in enumerate(encoder.encode(part.column(1).to_pylist())):
                data += end
                at, total = 0, len(data) // 4
                for length in binary_pieces(total, size):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    ids.append(data[4 * at : 4 * (at + length)])
                    totals.append(total)
                    at += length
            return {
                key: part.column(0).take(pa.array(rows, pa.int32())),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids": pa.array(ids, pa.binary()),
                "doc_tokens": pa.array(totals, pa.int64()),
            }

        return step

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long"
    pieces = map_text(docs.select(key, text), text, schema, start)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write the pieces as Parquet with one folder per length, ready for equal-length batches."""
    pieces.hint("rebalance", "length").write.partitionBy("length").parquet(folder)
