"""Score toxicity with a support vector machine on a subsequence string kernel.

The kernel compares two words by the letter triples that they share in order, with gaps
allowed: each triple counts less the further it is spread. So an insult is still found
with letters put in, left out or parted by other signs. Landmark words span the kernel's
space (Nyström), in which a linear machine learns from labelled sentences. Labels mark
whole documents: every sentence of a clean one is clean, but a toxic one has clean sentences
too, so only the words that best explain its label stand for it. A sentence scores as its
highest word does, and a document as its highest sentence.
"""

import itertools
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import CACHE_WORDS, bounded_sample, filter_text, map_text

ship_by_value(__name__)

#: What a triple keeps of its weight for each letter that it is spread over.
DECAY = 0.6

#: Words are compared in stretches of this many signs; longer ones overlap by half.
STRETCH = 14

#: The margin of texts without any word to judge.
LOWEST = -2.0

#: Letters spelled out with single spaces between them.
SPELLED = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")


def triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all letter triples in a word of this length, and their weights.

    The weights are scaled to unit length, so that long words have no advantage.
    """
    at = np.array(list(itertools.combinations(range(length), 3)), np.int64)
    weight = DECAY ** (at[:, 2] - at[:, 0] + 1.0)
    return at, (weight / np.linalg.norm(weight)).astype(np.float32)


def folded(word: str) -> str:
    """Lower-case letters a to z without accents; other letters and signs fall away."""
    if not word.isascii():
        word = unicodedata.normalize("NFKD", word)
    return "".join(c for c in word.lower() if "a" <= c <= "z")


def stretches(word: str) -> list[str]:
    """The folded word, or its overlapping stretches if it is long; none under three letters."""
    word = folded(word)
    if len(word) <= STRETCH:
        return [word] if len(word) > 2 else []
    return [word[at : at + STRETCH] for at in range(0, len(word) - STRETCH // 2, STRETCH // 2)]


def triple_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of ``table``'s rows over each word's weighted triples. The words are folded."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode(), np.uint8).astype(np.int64) - ord("a")
    starts = np.cumsum(lengths) - lengths
    out = np.zeros((len(words), *table.shape[1:]), np.float32)
    for length in np.unique(lengths):
        at, weight = triples(int(length))
        rows = np.flatnonzero(lengths == length)
        for some in np.array_split(rows, len(rows) * len(at) * max(1, out[0].size) // 4_000_000 + 1):
            own = letters[starts[some, None] + np.arange(length)]
            code = (own[:, at[:, 0]] * 26 + own[:, at[:, 1]]) * 26 + own[:, at[:, 2]]
            out[some] = np.tensordot(weight, table[code], axes=(0, 1))
    return out


@dataclass
class ToxicityModel:
    """``table``: what each letter triple adds to a word's margin; then bias and calibration."""

    table: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, words: list[str]) -> dict[str, float]:
        """The margin of each word as written; words without three letters have the lowest."""
        parts = {word: stretches(word) for word in words}
        distinct = list(set(itertools.chain.from_iterable(parts.values())))
        known = dict(zip(distinct, self.table_margins(distinct).tolist()))
        return {word: max(map(known.__getitem__, own), default=LOWEST) for word, own in parts.items()}

    def table_margins(self, distinct: list[str]) -> np.ndarray:
        return triple_scores(distinct, self.table) + self.bias if distinct else np.zeros(0, np.float32)

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.asarray(margin, float) + self.shift)))


def text_words(text: str) -> list[str]:
    """White-space separated words, and spelled-out ones put together."""
    return text.split() + [run.replace(" ", "") for run in SPELLED.findall(text)]


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float) -> np.ndarray:
    """Primal linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        own = x[active] * weight[active, None]
        new = np.linalg.solve(np.eye(len(w)) / cost + own.T @ x[active], own.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 20_000,
    landmarks: int = 160,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
) -> ToxicityModel:
    """Fit the machine on at most ``max_documents`` labelled documents, half of each class at most.

    ``labels`` has the documents' keys and the label, 0 or 1. Texts of over ``max_bytes`` bytes
    teach nothing, so that both limits together bound the sample; rows without text or label are
    left out. If a class is missing, nothing can be learned and the model finds no text toxic.
    """
    chosen = [
        bounded_sample(labels.where(F.col(label) == value), key, max_documents // 2).withColumn("is_toxic", F.lit(value == 1)) for value in (0, 1)
    ]
    texts = docs.where(F.octet_length(text) <= max_bytes).select(key, text)
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), key).select(text, "is_toxic").collect()
    rows = [[row[0] for row in found if row[1] == value] for value in (False, True)]
    del found
    if not all(rows):
        return ToxicityModel(np.zeros(26**3, np.float32), 0.0, 0.0, -10.0)
    bags = [sorted({part for word in text_words(value) for part in stretches(word)}) for own in rows for value in own]
    toxic = np.repeat([False, True], [len(rows[0]), len(rows[1])])

    words, index = np.unique(np.array(list(itertools.chain.from_iterable(bags)), str), return_inverse=True)
    sizes = np.fromiter(map(len, bags), np.int64, len(bags))
    owner = np.repeat(np.arange(len(bags)), sizes)
    in_toxic = np.bincount(index, toxic[owner], len(words))
    in_clean = np.bincount(index, ~toxic[owner], len(words))
    share_toxic, share_clean = in_toxic / toxic.sum(), in_clean / (~toxic).sum()
    spread = np.sqrt((share_toxic + share_clean) * (1 / toxic.sum() + 1 / (~toxic).sum()) + 1e-12)
    evidence = (share_toxic - share_clean) / spread

    chosen = np.unique(np.r_[np.argsort(-evidence, kind="stable")[: landmarks // 2], np.argsort(-in_clean, kind="stable")[: landmarks // 2]])
    basis = np.zeros((26**3, len(chosen)), np.float32)
    for column, word in enumerate(words[chosen]):
        at, weight = triples(len(word))
        own = np.frombuffer(word.encode(), np.uint8).astype(np.int64) - ord("a")
        np.add.at(basis[:, column], (own[at[:, 0]] * 26 + own[at[:, 1]]) * 26 + own[at[:, 2]], weight)
    values, vectors = np.linalg.eigh(basis.T.astype(float) @ basis)
    keep = values > 1e-6 * values.max()
    table = (basis @ (vectors[:, keep] / np.sqrt(values[keep]))).astype(np.float32)

    # Clean examples: all words that clean sentences use, common ones and a fixed draw of the rest.
    clean = np.flatnonzero(in_clean > 0)
    clean = clean[np.argsort(-in_clean[clean], kind="stable")][:: max(1, len(clean) // 12_000)]
    clean = np.union1d(clean, np.flatnonzero(in_clean >= 5)[:8000])
    x_clean = triple_scores(words[clean].tolist(), table)
    witness = explaining_words(index, owner, toxic, in_clean)
    x = np.r_[x_clean, triple_scores(words[witness].tolist(), table)]
    y = np.repeat([-1.0, 1.0], [len(clean), len(witness)])
    weight = np.repeat([1.0, max(1.0, 0.1 * len(clean) / len(witness))], [len(clean), len(witness)])
    w = fit_svm(x, y, weight, cost=10.0)
    line = (table @ w[:-1]).astype(np.float32)
    margin = triple_scores(words.tolist(), line) + w[-1]
    model = ToxicityModel(line, float(w[-1]), 1.0, 0.0)
    top = np.full(len(bags), LOWEST)
    np.maximum.at(top, owner, margin[index])
    model.slope, model.shift = calibrated(top, toxic)
    return model


def explaining_words(index: np.ndarray, owner: np.ndarray, toxic: np.ndarray, in_clean: np.ndarray) -> np.ndarray:
    """The few words that tell most toxic documents from clean ones.

    The word with the best evidence comes first; the documents that hold it need no other, so
    the rest of their words, which copies may repeat often, gain nothing from them.
    """
    open_, chosen = toxic.copy(), []
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    while len(chosen) < 300:
        share = np.bincount(index, open_[owner], len(in_clean)) / n_toxic
        other = in_clean / n_clean
        evidence = (share - other) / np.sqrt((share + other) * (1 / n_toxic + 1 / n_clean) + 1e-12)
        best = int(evidence.argmax())
        if chosen and evidence[best] < 1.5:
            break
        chosen.append(best)
        open_[owner[index == best]] = False
    return np.array(chosen)


def calibrated(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities.

    It crosses one half where the fewest training documents are on the wrong side.
    """
    order = np.argsort(margin, kind="stable")
    wrong = np.r_[toxic.size - toxic.sum(), toxic.size - toxic.sum() + np.cumsum(np.where(toxic[order], 1, -1))]
    edges = np.r_[margin[order][0] - 1, margin[order], margin[order][-1] + 1]
    best = np.flatnonzero(wrong == wrong.min())
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    cut = (edges[widest] + edges[widest + 1]) / 2
    slope = 4.0 / max(0.25, float(np.std(margin)))
    return slope, -slope * cut


class Scorer:
    """Margins and worst words of whole texts; remembers the words that it has judged."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, list[str | None]]:
        split = [set(text_words(text or "")) for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known, new = {}, set().union(*split)
        self.known.update(self.model.margins(list(new)))
        top = np.array([max(map(self.known.__getitem__, words), default=LOWEST) for words in split])
        worst = [min((w for w in words if self.known[w] == most > LOWEST), default=None) for words, most in zip(split, top)]
        return top, worst


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``score`` (0 to 1) and ``worst_word`` of every whole text.

    Texts without a word of three letters, null ones too, get the lowest score and no word.
    Repeated rows are scored each for itself; other columns are left out.
    """

    def start():
        scorer = Scorer(model)

        def step(part: pa.RecordBatch) -> dict:
            top, worst = scorer(part.column(1).to_pylist())
            return {key: part.column(0), "score": pa.array(model.score(top)), "worst_word": pa.array(worst, pa.string())}

        return step

    kind = docs.schema[key].dataType.simpleString()
    return map_text(docs.select(key, text), text, f"`{key}` {kind}, score double, worst_word string", start)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The documents that score under ``limit``, with all their columns. Empty texts stay."""

    def start():
        scorer = Scorer(model)
        return lambda texts: model.score(scorer(texts)[0]) < limit

    return filter_text(docs, text, start)
