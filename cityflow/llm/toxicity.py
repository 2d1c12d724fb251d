"""Score texts for toxicity with a subsequence string kernel and a support vector machine.

Two words are alike when they share runs of characters in order, gaps allowed, each
gap costing weight. An insult therefore stays close to its spellings with inserted
or repeated characters. A sample of labelled texts gives words to learn from: every
word of clean texts is clean, and each toxic text has at least one toxic word, which
training finds by turns. The machine is linear over Nystrom features, the kernel
with a set of landmark words. Summed over the landmarks, its weights become one
table of character subsequences, with which a word costs a few lookups.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Subsequences of four characters within a stretch of seven; each character of the stretch multiplies the weight by GAP.
REACH = 7
GAP = 0.6
OFFSETS = [(a, b, c) for c in range(3, REACH) for b in range(2, c) for a in range(1, b)]
# Character codes: 0 parts words, 1 begins one, letters a to z, digits, then letters beyond ASCII and marks by remainder.
CODES = 48
LANDMARKS = 300
ROUNDS = 7
# Price of a word on the wrong side, once for each text that it stands for up to a limit: words of one text alone bend little.
COST, MOST_OFTEN = 5.0, 20
# Labelled texts that the machine is trained on, at most.
SAMPLE_ROWS = 6000
# Words of a text whose margins count by themselves.
WORST = 3
# Words whose margins a task remembers at once.
KNOWN_WORDS = 500_000

_CODE = np.zeros(1 << 16, np.int32)
for _c in range(33, 1 << 16):
    _s = chr(_c)
    _CODE[_c] = 2 + _c - 97 if "a" <= _s <= "z" else 28 + _c % 3 if _s.isdigit() else 31 + _c % 13 if _s.isalpha() else 44 + _c % 4


def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all words in one row, each begun by 1 and followed by zeros; and where each begins."""
    text = (" " * REACH).join(["\x01" + w for w in words]) + " " * REACH
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = _CODE[np.minimum(codes, (1 << 16) - 1)]
    out[codes == 1] = 1
    return out, np.flatnonzero(codes == 1)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, subsequence, weight)`` of every subsequence; each word's weights have length 1."""
    codes, starts = encode(words)
    owner = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(codes))))
    found = []
    for a, b, c in OFFSETS:
        w = codes[: -c or None], codes[a : len(codes) - c + a], codes[b : len(codes) - c + b], codes[c:]
        at = np.flatnonzero((w[0] > 0) & (w[1] > 0) & (w[2] > 0) & (w[3] > 0))
        key = ((w[0][at] * CODES + w[1][at]) * CODES + w[2][at]) * CODES + w[3][at]
        found.append((owner[at], key, np.full(len(at), GAP ** (c + 1))))
    word, key, weight = (np.concatenate(x) for x in zip(*found))
    size = np.sqrt(np.bincount(word, weight**2, len(words)))
    return word, key, weight / size[word]


def runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1`` and so on, ``count`` of them, for each pair in turn."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def margins(words: list[str], table: np.ndarray) -> np.ndarray:
    """The machine's output for each word, without its threshold; 0 for words of fewer than three characters."""
    if not words:
        return np.zeros(0)
    word, key, weight = subsequences(words)
    return np.bincount(word, table[key] * weight, len(words))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Likeness of every word to every landmark, through an index of the landmarks' subsequences."""
    out = np.empty((len(words), len(landmarks)))
    owner, own_key, own_weight = subsequences(landmarks)
    order = np.argsort(own_key, kind="stable")
    owner, own_weight = owner[order], own_weight[order]
    own_key = own_key[order]
    for i in range(0, len(words), 1000):
        part = words[i : i + 1000]
        word, key, weight = subsequences(part)
        first = np.searchsorted(own_key, key)
        count = np.searchsorted(own_key, key, "right") - first
        at = runs(first, count)
        shared = np.repeat(word, count) * len(landmarks) + owner[at]
        likeness = np.bincount(shared, np.repeat(weight, count) * own_weight[at], len(part) * len(landmarks))
        out[i : i + len(part)] = likeness.reshape(len(part), -1)
    return out


def fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, turns: int = 25) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the threshold."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 1.0
    for _ in range(turns):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def bare_words(text: str | None) -> set[str]:
    """Distinct lower-case words without the marks around them."""
    return {w for w in (raw.strip(".,;:!?\"'()[]{}#$%*|-") for raw in set((text or "").lower().split())) if w}


def worst_margins(all_margins: np.ndarray) -> np.ndarray:
    """A text's highest margins, falling, and the logarithm of the share of words above 0."""
    top = np.sort(np.partition(np.r_[all_margins, [-2.0] * WORST], -WORST)[-WORST:])[::-1]
    return np.r_[top, np.log((np.count_nonzero(all_margins > 0) + 0.1) / (len(all_margins) + 10))]


class ToxicWords:
    """A table of subsequence weights with its threshold, and the weights of a text's worst words in its score."""

    def __init__(self, table: np.ndarray, threshold: float, base: float):
        self.table, self.threshold, self.base = table, threshold, base
        self.blend = np.zeros(WORST + 2)
        self.known: dict[str, float] = {}

    def trained(self) -> ToxicWords:
        """The same model without the words that it remembers."""
        self.known = {}
        return self

    def worst(self, texts: list[set[str]]) -> np.ndarray:
        """For each text the highest margins of its words, falling, and the share of words over the threshold."""
        new = list(set().union(*texts) - self.known.keys())
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, list(set().union(*texts))
        self.known.update(zip(new, np.clip(self.judge(new), -2, 1.5).tolist()))
        return np.array([worst_margins(np.fromiter(map(self.known.__getitem__, t), float, len(t))) for t in texts]).reshape(-1, WORST + 1)

    def judge(self, words: list[str]) -> np.ndarray:
        """The margin of each word, above 0 for toxic ones."""
        parts = [margins(words[i : i + 5000], self.table) for i in range(0, len(words), 5000)]
        return np.concatenate([*parts, np.zeros(0)]) + self.threshold

    def score(self, texts: list[set[str]]) -> np.ndarray:
        """Scores of texts from 0 to 1; texts without words get the share of toxic texts."""
        z = self.worst(texts) @ self.blend[:-1] + self.blend[-1]
        return np.where([bool(t) for t in texts], 1 / (1 + np.exp(-np.clip(z, -30, 30))), self.base)


def fit_blend(x: np.ndarray, y: np.ndarray, turns: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step * min(1.0, 3 / max(1e-9, np.abs(step).max()))
    return w


class WordSets:
    """Sets of words, none empty, as places in the sorted list of all their words."""

    def __init__(self, sets: list[set[str]], place: dict[str, int]):
        self.sizes = np.array([len(t) for t in sets])
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)
        words = np.fromiter((place[w] for t in sets for w in t), np.int64, self.sizes.sum())
        self.words = words[np.lexsort((words, self.owner))]

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Each set's word with the highest of the words' ``values``, the first of equals."""
        ours = values[self.words]
        top = np.maximum.reduceat(ours, np.cumsum(self.sizes) - self.sizes)
        at = np.flatnonzero(ours == top[self.owner])
        return self.words[at[np.unique(self.owner[at], return_index=True)[1]]]

    def having(self, feature: np.ndarray, features: int) -> np.ndarray:
        """In how many sets each feature is, given every word's feature or -1."""
        pairs = self.owner * features + feature[self.words]
        return np.bincount(np.unique(pairs[feature[self.words] >= 0]) % features, minlength=features)


def typical_beginnings(pool: list[str], toxic: WordSets, clean: WordSets) -> np.ndarray:
    """For each word of ``pool`` how typical of toxic texts its most typical beginning is."""
    odds = np.full(len(pool), -9.0)
    for n in (4, 5, 6):
        stems: dict[str, int] = {}
        stem = np.array([stems.setdefault(w[:n], len(stems)) if len(w) >= n else -1 for w in pool])
        if stems:
            bad, good = toxic.having(stem, len(stems)), clean.having(stem, len(stems))
            log_odds = np.log((bad + 0.1) / (len(toxic.sizes) + 1)) - np.log((good + 0.5) / (len(clean.sizes) + 1))
            odds = np.where(stem >= 0, np.maximum(odds, log_odds[stem]), odds)
    return odds


def learn(texts: Iterable[str | None], toxic: list[int], seed: int = 7) -> ToxicWords:
    """Train on whole labelled texts, which are read once. With one label only, every text gets that label's share as its score.

    ``toxic`` may still grow while the texts are read.
    """
    words = [bare_words(t) for t in texts]
    bad, good = ([w for w, y in zip(words, toxic) if y == label and w] for label in (1, 0))
    base = (sum(toxic) + 0.5) / (len(toxic) + 2)
    if not bad or not good:
        only = ToxicWords(np.zeros(CODES**4, np.float32), 0.0, base)
        only.blend[-1] = np.log(base / (1 - base))
        return only
    rng = np.random.default_rng(seed)
    pool = sorted(set().union(*bad, *good))
    place = {w: i for i, w in enumerate(pool)}
    toxic_sets, clean_sets = WordSets(bad, place), WordSets(good, place)
    del words, bad, good, place
    harmless = np.unique(clean_sets.words)
    clean = rng.choice(harmless, min(len(harmless), 8000), replace=False)
    witness = toxic_sets.highest(typical_beginnings(pool, toxic_sets, clean_sets))
    for _ in range(ROUNDS):
        seen, often = np.unique(witness, return_counts=True)
        ours, others = ([pool[i] for i in ws] for ws in (seen, np.setdiff1d(clean, seen)))
        some = lambda ws, n: rng.choice(ws, min(len(ws), n), replace=False).tolist()
        landmarks = some(ours, LANDMARKS // 2) + some(others, LANDMARKS // 2)
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        root = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
        x = kernel(ours + others, landmarks) @ root
        y = np.r_[np.ones(len(ours)), -np.ones(len(others))]
        w = fit_machine(x, y, COST * np.r_[np.minimum(often, MOST_OFTEN), np.ones(len(others))])
        owner, key, weight = subsequences(landmarks)
        table = np.bincount(key, weight * (root @ w[:-1])[owner], CODES**4).astype(np.float32)
        model = ToxicWords(table, float(w[-1]), base)
        judged = model.judge(pool)
        witness = toxic_sets.highest(judged)
        clean = np.union1d(clean, clean_sets.highest(judged))
    bounded = np.clip(judged, -2, 1.5)
    worst = [worst_margins(bounded[t]) for sets in (toxic_sets, clean_sets) for t in np.split(sets.words, np.cumsum(sets.sizes)[:-1])]
    model.blend = fit_blend(np.array(worst), np.repeat([1.0, 0.0], [len(toxic_sets.sizes), len(clean_sets.sizes)]))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Learn from the labelled documents and score all documents.

    ``labels`` holds the rows to learn from. Of these, at most ``SAMPLE_ROWS``
    documents are used, drawn by a hash of the
    key, and one task trains on them. Returns ``row`` (the whole input row) and ``score`` (0 to 1), from the text
    alone. Null and wordless texts get the share of toxic texts in the sample. Without any label, all
    scores are 0.5 at most; an empty table gives no rows.
    """
    known = labels.select(F.col(key).alias("marked"), F.col(label).cast("int").alias("mark")).where("marked IS NOT NULL AND mark IS NOT NULL")
    drawn = known.groupBy("marked").agg(F.max("mark").alias("mark")).orderBy(F.xxhash64("marked"), "marked").limit(SAMPLE_ROWS)
    sample = docs.select(F.col(key).alias("of"), F.col(text).alias("text")).join(F.broadcast(drawn), F.col("of") == F.col("marked"))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic: list[int] = []

        def texts() -> Iterator[str | None]:
            for batch in batches:
                toxic.extend((batch["mark"] > 0).astype(int))
                yield from batch["text"]

        yield pd.DataFrame({"model": [zlib.compress(pickle.dumps(learn(texts(), toxic).trained()), 1)]})

    ordered = sample.select("marked", "text", "mark").repartition(1).sortWithinPartitions("marked", "text").select("text", "mark")
    trained = ordered.mapInPandas(train, "model binary").collect()
    model = pickle.loads(zlib.decompress(trained[0].model)) if trained else learn([], [])

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.concatenate([model.score([bare_words(t) for t in batch[i : i + 200]]) for i in range(0, len(batch), 200)] or [np.zeros(0)]))

    return docs.select(F.struct("*").alias("row"), score(F.col(text)).alias("score"))
