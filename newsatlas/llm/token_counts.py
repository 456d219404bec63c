"""Count byte-level BPE tokens with array operations over many words at once.

Texts are cut into pre-tokens. The distinct ones lie one after the other in flat arrays
(ragged rows). In each round every row applies its lowest-ranked pair wherever it occurs;
rows without a mergeable pair are done, and the symbols they have left are their tokens.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import CACHE_WORDS, map_text

ship_by_value(__name__)

#: How byte-level BPE cuts a text: contractions, words, numbers, other signs, white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NO_PAIR = np.iinfo(np.int32).max

#: Marks a part whose pre-tokens depend on the white space around it; above any real count.
ODD_PART = 1 << 40


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary's spelling."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class TokenCounter:
    """Token counts of whole texts for one byte-level BPE definition."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.array([vocabulary[letter] for letter in byte_letters()], np.int64)
        added = sorted((x["content"] for x in parsed.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.find = regex.compile(PRE_TOKENS).findall
        self.words: dict[str, int] = {}
        self.parts: dict[str, int] = {}

    def ranks(self, symbols: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol, NO_PAIR where none does."""
        out = np.full(len(symbols), NO_PAIR, np.int32)
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (row[:-1] == row[1:])
        out[:-1][known] = self.order[at[known]]
        return out

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty pre-token."""
        data = [word.encode() for word in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        symbols = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        row = np.repeat(np.arange(len(data)), lengths)
        tokens = np.zeros(len(data), np.int64)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            size = np.diff(np.r_[first, len(row)])
            rank = self.ranks(symbols, row)
            best = np.minimum.reduceat(rank, first)
            tokens[row[first]] = size
            active = np.repeat(best < NO_PAIR, size)
            hit = active & (rank == np.repeat(best, size))
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # In a run such as "aaaa" the pair occurs at every symbol: take every other one.
            fresh = np.r_[True, np.diff(at) > 1]
            begin = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - begin) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            active[at + 1] = False
            symbols, row = symbols[active], row[active]
        return tokens

    def count_found(self, found: list[list[str]]) -> list[int]:
        """Tokens of lists of pre-tokens."""
        new = list(set().union(*found) - self.words.keys())
        if len(self.words) + len(new) > CACHE_WORDS:
            self.words = {}
            new = list(set().union(*found))
        if new:
            self.words.update(zip(new, self.count_words(new).tolist()))
        return [sum(map(self.words.__getitem__, words)) for words in found]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; strings of added tokens inside a text count as one token.

        A single space between two other characters always opens a pre-token. So the parts
        between such spaces are counted once each, and a text is the sum of its parts.
        Texts with further white space beside a space, or with added tokens, are cut whole.
        """
        split = [text.split(" ") for text in texts]
        heads = [parts[0] for parts in split]
        for parts in split:
            del parts[0]
        new = set().union(*split) - self.parts.keys()
        if len(self.parts) + len(new) > CACHE_WORDS:
            self.parts = {}
            new = set().union(*split)
        plain = [part for part in new if part and not part[0].isspace() and not part[-1].isspace()]
        self.parts.update(dict.fromkeys(new, ODD_PART))
        self.parts.update(zip(plain, self.count_found([self.find(" " + part) for part in plain])))
        counts = [sum(map(self.parts.__getitem__, parts)) for parts in split]
        for k, count in enumerate(self.count_found([self.find(head) for head in heads])):
            counts[k] += count if not heads[k][-1:].isspace() else ODD_PART
        for k, text in enumerate(texts):
            if counts[k] >= ODD_PART or self.added is not None and self.added.search(text):
                pieces = self.added.split(text) if self.added is not None else [text]
                counts[k] = len(pieces) - 1 + sum(self.count_found([self.find(piece) for piece in pieces]))
        return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    Null texts count as empty: no bytes and no tokens. Repeated rows are counted each for
    itself; other columns are left out.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def start():
        counter = TokenCounter(definition)

        def step(part: pa.RecordBatch) -> dict:
            texts = [value or "" for value in part.column(2).to_pylist()]
            return {key: part.column(0), "n_bytes": part.column(1), "n_tokens": pa.array(counter.count(texts), pa.int64())}

        return step

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    kind = docs.schema[key].dataType.simpleString()
    return map_text(docs.select(key, size, text), text, f"`{key}` {kind}, n_bytes long, n_tokens long", start)
