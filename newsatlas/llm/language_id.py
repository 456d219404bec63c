"""Identify languages with error-correcting output codes.

Every language gets a codeword. For each bit a binary classifier on hashed letter n-grams
learns whether a text's language has that bit set. A text gets the language whose codeword
loses least against the classifiers' answers, each weighted by how well it did in training;
a near tie flags the text as ambiguous.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import CACHE_WORDS, bounded_sample, map_text

ship_by_value(__name__)

UNDETERMINED = "und"
BUCKETS = 4096  # as many as the 12 bits that a hash keeps
LONGEST_GRAM = 4

#: Two languages whose mean losses differ by less than this leave a text ambiguous.
NEAR_TIE = 0.1


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each language.

    Up to seven languages get every split into two groups once. More get 15 random
    splits for each doubling, the best of 50 draws by the least distance between rows.
    """
    if languages <= 7:
        tails = itertools.product((1, -1), repeat=max(0, languages - 1))
        columns = [(1, *tail) for tail in tails if -1 in tail]
        return np.array(columns, np.float32).reshape(len(columns), languages).T
    rng, bits = np.random.default_rng(seed), int(15 * np.ceil(np.log2(languages)))
    draws = (rng.choice([-1.0, 1.0], (languages, bits)).astype(np.float32) for _ in range(50))
    return max(draws, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


class Letters:
    """Tells letters from other signs; looks up each code point once."""

    def __init__(self):
        self.kinds = np.full(0x110000, -1, np.int8)

    def __call__(self, text: np.ndarray) -> np.ndarray:
        kinds = self.kinds[text]
        if (kinds < 0).any():
            for code in np.unique(text[kinds < 0]).tolist():
                self.kinds[code] = chr(code).isalpha()
            kinds = self.kinds[text]
        return kinds > 0


def grams(words: list[str], letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word and the bucket, one pair for every n-gram occurrence.

    A word has a space at each end; signs other than letters count as spaces, and an
    n-gram may have spaces at its ends only.
    """
    text = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "replace"), np.uint32)
    word = np.cumsum(text == 32) - 1
    code = np.where(letters(text), text, 32).astype(np.uint64)
    gap = code == 32
    owners, buckets = [], []
    value, inner = np.zeros(len(code), np.uint64), np.ones(len(code), bool)
    for n in range(1, min(LONGEST_GRAM, len(code)) + 1):
        size = len(code) - n + 1
        value = value[:size] * np.uint64(0x100000001B3) + code[n - 1 :] + np.uint64(n)
        inner = inner[:size] & ~gap[n - 2 : n - 2 + size] if n > 2 else inner[:size]
        good = inner & ~(gap[:size] & gap[n - 1 :])
        owners.append(word[:size][good])
        buckets.append((value[good] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class LanguageModel:
    """Trained bit classifiers: ``weights`` by bucket, then ``bias``; ``trust`` by bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, sums: np.ndarray, counts: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """Language, score and ambiguity of texts from their summed gram weights."""
        if not self.languages:
            return [UNDETERMINED] * len(counts), np.zeros(len(counts)), np.ones(len(counts), bool)
        margins = sums / np.maximum(counts, 1)[:, None] + self.bias
        hinge = np.maximum(0, 1 - margins[:, None, :] * self.code[None])
        loss = hinge @ self.trust / max(self.trust.sum(), 1e-9)
        best = loss.argmin(axis=1)
        ordered = np.sort(loss, axis=1)
        weight = np.exp(-6 * (loss - ordered[:, :1]))
        score = 1 / weight.sum(axis=1)
        tie = ordered[:, 1] - ordered[:, 0] < NEAR_TIE if loss.shape[1] > 1 else np.zeros(len(loss), bool)
        known = counts > 0
        names = [self.languages[k] if seen else UNDETERMINED for k, seen in zip(best, known)]
        return names, np.where(known, score, 0.0), np.where(known, tie, True)


def train(docs: DataFrame, max_documents: int = 4000, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit the bit classifiers on at most ``max_documents`` labelled rows.

    Each text gives three examples, the whole and two stretches of 2 and 12 words, as hashed
    n-gram shares; only those leave the tasks. Rows without text or language are left out.
    If none is left, the model calls every text ``und``, with score 0.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())

    def start():
        letters = Letters()

        def step(part: pa.RecordBatch) -> dict:
            langs, buckets, shares = [], [], []
            for value, name in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = value.lower().split()
                middle = len(words) // 2
                for piece in (words, words[middle : middle + 2], words[middle : middle + 12]):
                    if piece and len(found := grams(piece, letters)[1]):
                        own, count = np.unique(found, return_counts=True)
                        langs.append(name)
                        buckets.append(own)
                        shares.append((count / len(found)).astype(np.float32))
            return {
                "lang": pa.array(langs, pa.string()),
                "buckets": pa.array(buckets, pa.list_(pa.int32())),
                "shares": pa.array(shares, pa.list_(pa.float32())),
            }

        return step

    sample = labelled.join(bounded_sample(labelled, key, max_documents), key).select(text, F.col(lang).alias("lang"))
    rows = map_text(sample, text, "lang string, buckets array<int>, shares array<float>", start).toArrow().combine_chunks()
    if not len(rows):
        code = codewords(1)
        return LanguageModel([], code, np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32), np.ones(code.shape[1]))
    named = np.array(rows.column("lang").to_pylist())
    languages = sorted(set(named.tolist()))
    code = codewords(len(languages))
    target = code[np.searchsorted(languages, named)]
    square, product = np.zeros((BUCKETS + 1, BUCKETS + 1), np.float32), np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    for at, x in _dense(rows):
        for low in range(0, BUCKETS + 1, 1024):
            square[low : low + 1024] += x[:, low : low + 1024].T @ x
        product += x.T @ target[at : at + len(x)]
    square[np.diag_indices(BUCKETS + 1)] += 1e-3 * len(rows) / BUCKETS
    solved = _solve(square, product)
    right = sum((np.sign(x @ solved) == target[at : at + len(x)]).sum(axis=0) for at, x in _dense(rows))
    return LanguageModel(languages, code, solved[:-1], 0.1 * solved[-1], np.maximum(2 * right / len(rows) - 1, 0.01))


def _dense(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """The examples as matrices of up to 1,000 rows, each with the number of its first row.

    The last column is constant and stands for the bias.
    """
    for at in range(0, len(rows), 1000):
        part = rows.slice(at, 1000).combine_chunks()
        buckets, shares = (part.column(name).chunk(0) for name in ("buckets", "shares"))
        x = np.zeros((len(part), BUCKETS + 1), np.float32)
        x[:, -1] = 0.1
        x[np.repeat(np.arange(len(part)), np.diff(buckets.offsets)), buckets.flatten()] = shares.flatten()
        yield at, x


def _solve(square: np.ndarray, product: np.ndarray, steps: int = 500) -> np.ndarray:
    """Solve ``square @ x = product`` by conjugate gradients, which need no copy of ``square``."""
    scale = 1 / np.diag(square)[:, None]
    x, left = np.zeros_like(product), product.copy()
    way = scale * left
    size, tiny = (left * way).sum(axis=0), np.float32(1e-30)
    for _ in range(steps):
        if (np.abs(left).max(axis=0) <= 1e-5 * np.abs(product).max(axis=0)).all():
            break
        moved = square @ way
        step = size / np.maximum((way * moved).sum(axis=0), tiny)
        x += step * way
        left -= step * moved
        turned = scale * left
        before, size = size, (left * turned).sum(axis=0)
        way = turned + size / np.maximum(before, tiny) * way
    return x


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every whole text.

    A null text, or one without letters, is ``und`` with score 0 and counts as ambiguous.
    Repeated rows are judged each for itself; other columns are left out.
    """

    def start():
        letters, rows = Letters(), {}
        table = np.zeros((0, model.weights.shape[1] + 1), np.float32)

        def step(part: pa.RecordBatch) -> dict:
            nonlocal rows, table
            split = [(value or "").lower().split() for value in part.column(1).to_pylist()]
            new = list(set().union(*split) - rows.keys())
            if len(rows) + len(new) > CACHE_WORDS:
                rows, table = {}, table[:0]
                new = list(set().union(*split))
            if new:
                word, bucket = grams(new, letters)
                sums = np.zeros((len(new), table.shape[1]), np.float32)
                order = np.argsort(word, kind="stable")
                if len(order):
                    word, bucket = word[order], bucket[order]
                    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                    sums[word[first], :-1] = np.add.reduceat(model.weights[bucket], first)
                    sums[word[first], -1] = np.diff(np.r_[first, len(word)])
                rows.update(zip(new, range(len(rows), len(rows) + len(new))))
                table = np.concatenate([table, sums])
            totals = np.zeros((len(split), table.shape[1]))
            for total, words in zip(totals, split):
                if words:
                    total[:] = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
            names, score, tie = model.decode(totals[:, :-1], totals[:, -1])
            return {key: part.column(0), "lang_pred": pa.array(names, pa.string()), "score": pa.array(score), "ambiguous": pa.array(tie)}

        return step

    kind = docs.schema[key].dataType.simpleString()
    return map_text(docs.select(key, text), text, f"`{key}` {kind}, lang_pred string, score double, ambiguous boolean", start)
