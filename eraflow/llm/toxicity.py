"""Toxic documents by a support vector machine on a subsequence string kernel.

The kernel compares two words by the letters they share in order, with gaps
between them at a discount, so insults with inserted letters or other endings
stay close to those seen. Nyström landmarks, words of the training texts, turn
the kernel into a linear model over subsequences. A text is as toxic as its
most toxic word: training picks that word in every toxic text anew in each
round, against words of clean texts. Clean words count by how many clean texts they
would decide, so that a common one can't stay near the insults.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Subsequences of so many letters within so many places; each place costs DECAY.
LETTERS, SPAN, DECAY = 4, 7, 0.7
#: Subsequences are numbered by a hash into a table of this size.
TABLE_BITS = 20
PATTERNS = [(0, *inner) for inner in combinations(range(1, SPAN), LETTERS - 1)]
#: Letters set apart by single spaces, read as one word.
SPACED = re.compile(r"(?<!\w)\w(?: \w(?!\w)){3,}")
NOT_LETTERS = re.compile(r"[\W_]+")
KEPT_WORDS = 300_000


def words_of(text: str) -> set[str]:
    """The distinct words of a text, and letters set apart joined to one."""
    text = text.lower()
    return {*text.split(), *(run.replace(" ", "") for run in SPACED.findall(text))}


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[float, np.ndarray]]]]:
    """For words of each length, their positions in the list, and for each gap
    pattern its weight and the numbers of the subsequences (words x places).
    Words count without other characters than letters and digits, framed by one
    mark at each end."""
    by_length: dict[int, list[int]] = {}
    framed = [f"^{NOT_LETTERS.sub('', w)}$" for w in words]
    for i, w in enumerate(framed):
        by_length.setdefault(len(w), []).append(i)
    for length, chosen in by_length.items():
        codes = np.frombuffer("".join(framed[i] for i in chosen).encode("utf-32-le"), np.uint32).reshape(-1, length)
        codes = codes.astype(np.uint64)
        found = []
        for pattern in PATTERNS:
            if pattern[-1] < length:
                places = length - pattern[-1]
                number = np.zeros((len(chosen), places), np.uint64)
                for step in pattern:
                    number = (number + codes[:, step : step + places]) * np.uint64(0x9E3779B97F4A7C15)
                    number ^= number >> np.uint64(29)
                found.append((DECAY ** (pattern[-1] + 1), (number >> np.uint64(64 - TABLE_BITS)).astype(np.int64)))
        yield np.array(chosen), found


def scale(found: list[tuple[float, np.ndarray]]) -> float:
    """The length of a word's feature vector when its subsequences differ."""
    return np.sqrt(sum(weight**2 * numbers.shape[1] for weight, numbers in found)) or 1.0


def apply_table(words: list[str], table: np.ndarray, row_of: np.ndarray | None = None) -> np.ndarray:
    """Each word's normalized inner product with every column of a table over
    subsequences; ``row_of`` says which row a subsequence has."""
    out = np.zeros((len(words), *table.shape[1:]), np.float32)
    for chosen, found in subsequences(words):
        for weight, numbers in found:
            out[chosen] += weight * table[numbers if row_of is None else row_of[numbers]].sum(axis=1)
        out[chosen] /= scale(found)
    return out


def landmark_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The landmarks' normalized features as a table with one column for each,
    and the row of each subsequence; row 0 is for those that none has."""
    entries = []
    for chosen, found in subsequences(words):
        for weight, numbers in found:
            column = np.repeat(chosen, numbers.shape[1])
            entries.append(np.stack([numbers.ravel(), column, np.full(numbers.size, weight / scale(found))]))
    number, column, weight = np.concatenate(entries, axis=1)
    used, row = np.unique(number.astype(np.int64), return_inverse=True)
    table = np.zeros((len(used) + 1, len(words)), np.float32)
    np.add.at(table, (row + 1, column.astype(np.int64)), weight)
    row_of = np.zeros(1 << TABLE_BITS, np.int32)
    row_of[used] = np.arange(1, len(used) + 1)
    return table, row_of


@dataclass
class ToxicityModel:
    """Weights over subsequences, and the steps from a text's highest word score to
    its probability: rising scores, and the probability at each."""

    table: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return np.interp(highest, self.scores, self.chances)


def support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last weight is
    the constant. Newton steps on the rows inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        active = y * (x @ w) < 1
        inner = x[active] * cost[active, None]
        new = np.linalg.solve(ridge + inner.T @ x[active], inner.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def rising_steps(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of 0-1 labels on a number: the middle of each step and its
    weighted share of ones. Neighbouring numbers are merged while shares fall, so a
    step lies where the labels change, however close the numbers are."""
    if not len(x):
        return np.zeros(1), np.full(1, 0.5)
    order = np.argsort(x, kind="stable")
    steps: list[list[float]] = []  # weight, ones, sum of x
    for value, label, w in zip(x[order], y[order], weight[order], strict=True):
        steps.append([w, w * label, w * value])
        while len(steps) > 1 and steps[-2][1] * steps[-1][0] >= steps[-1][1] * steps[-2][0]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    total, ones, sums = np.array(steps).T
    return sums / total, ones / total


def train(
    texts: list[str],
    toxic: list[int],
    landmarks: int = 256,
    rounds: int = 4,
    seed: int = 3,
    stands_for: tuple[float, float] = (1.0, 1.0),
) -> ToxicityModel:
    """Fits the model to labelled texts, in mixed order. Every fourth text is held
    back to turn scores into probabilities. Without examples of both kinds, every
    text gets the share of toxic ones. ``stands_for`` says how many texts each clean
    and each toxic one was drawn from; probabilities are those among all of them."""
    rng = np.random.default_rng(seed)
    all_labels = np.array(toxic, bool)
    weight = np.where(all_labels, stands_for[1], stands_for[0])
    held_back = np.arange(len(texts)) % 4 == 3
    label = all_labels[~held_back]
    bags = [sorted(words_of(t)) for t, later in zip(texts, held_back, strict=True) if not later]
    vocabulary = sorted(set().union(*bags)) if bags else []
    if not label.any() or label.all() or not vocabulary:
        share = float(np.average(label, weights=weight[~held_back])) if len(label) else 0.0
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), np.zeros(1), np.array([share]))
    number = {w: i for i, w in enumerate(vocabulary)}
    bags = [np.array([number[w] for w in bag], np.int64) for bag in bags]

    # how much likelier each subsequence is in toxic texts gives the first scores
    seen = np.zeros((2, 1 << TABLE_BITS), np.float32)
    in_texts = np.zeros((2, len(vocabulary)))
    for bag, is_toxic in zip(bags, label, strict=True):
        in_texts[int(is_toxic), bag] += 1
    for chosen, found in subsequences(vocabulary):
        for _, numbers in found:
            for kind in (0, 1):
                np.add.at(seen[kind], numbers.ravel(), np.repeat(in_texts[kind][chosen], numbers.shape[1]))
    share = (seen[1] + 0.3) / label.sum() / ((seen[0] + 0.3) / (~label).sum())
    table = np.log(share).astype(np.float32)
    scores = apply_table(vocabulary, table)

    # a word that clean texts use about as often can't be what makes a text toxic
    telling = (in_texts[1] + 0.1) / label.sum() > 3 * (in_texts[0] + 0.1) / (~label).sum()
    clean_words = np.flatnonzero(in_texts[0] > 0)
    topped = np.zeros(len(vocabulary))
    for _ in range(rounds):
        top = [bag[np.argsort(-scores[bag])[:3]] for bag in bags]
        positive = Counter(int(t[0]) for t, is_toxic in zip(top, label, strict=True) if is_toxic and len(t) and telling[t[0]])
        for t, is_toxic in zip(top, label, strict=True):
            if not is_toxic:
                topped[t] += 1
        usual = rng.choice(clean_words, min(len(clean_words), 3000), replace=False)
        negative = np.union1d(np.flatnonzero(topped), usual)
        if not positive:
            break
        picked = [i for i, _ in positive.most_common(landmarks * 2 // 3)]
        picked += rng.choice(negative, min(len(negative), landmarks // 3), replace=False).tolist()
        marks, row_of = landmark_table([vocabulary[i] for i in picked])
        chosen = np.concatenate([list(positive), negative]).astype(np.int64)
        near = apply_table([vocabulary[i] for i in chosen], marks, row_of)
        values, vectors = np.linalg.eigh(apply_table([vocabulary[i] for i in picked], marks, row_of).astype(np.float64))
        good = values > 1e-6 * values.max()
        whiten = vectors[:, good] / np.sqrt(values[good])
        y = np.where(np.arange(len(chosen)) < len(positive), 1.0, -1.0)
        cost = np.concatenate([list(positive.values()), 1 + topped[negative]])
        cost[y > 0] *= cost[y < 0].sum() / cost[y > 0].sum()
        w = support_vectors(near @ whiten, y, cost)
        table = (marks @ (whiten @ w[:-1])).astype(np.float32)[row_of]
        scores = apply_table(vocabulary, table)
    highest = Scorer(table).highest([t for t, later in zip(texts, held_back, strict=True) if later])
    return ToxicityModel(table, *rising_steps(highest, all_labels[held_back], weight[held_back]))


class Scorer:
    """The highest word score of texts. The scores of the first ``KEPT_WORDS``
    words are kept, among them the frequent ones."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.known: dict[str, float] = {}

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """For texts without words, a score below all others."""
        bags = [words_of(t or "") for t in texts]
        new = list(set().union(*bags).difference(self.known))
        self.known.update(zip(new, apply_table(new, self.table).tolist(), strict=True))
        highest = [max(map(self.known.__getitem__, bag), default=-2.0) for bag in bags]
        if len(self.known) > KEPT_WORDS:
            for word in new:
                del self.known[word]
        return np.array(highest)


def held_out(id_col: str) -> Column:
    """Whether an id belongs to the fifth of documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train_on(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """A model from a sample of the labelled documents: at most ``per_label``
    toxic and as many clean ones, drawn by a hash of their ids. Probabilities follow
    the share of toxic ones among all labels, not that in the sample. Only the
    sample's ids are sent to the documents. Rows without a label or text are left
    out."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.xxhash64(id_col).alias("order"))
    counts = dict(labels.where(F.col("label").isin(0, 1)).groupBy("label").count().collect())
    drawn = [labels.where(F.col("label") == kind).orderBy("order").limit(per_label) for kind in (0, 1)]
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").select("order", "text", "label").collect()
    sample = sorted(sample)
    clean, toxic = (max(1.0, counts.get(kind, 0) / per_label) for kind in (0, 1))
    return train([row.text for row in sample], [row.label for row in sample], stands_for=(clean, toxic))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``score`` (0 to 1, higher is
    likelier toxic) and ``predicted`` (1 from 0.5 on). Whole texts are read; a
    null or empty text gets the lowest score. Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value.table)
        for batch in batches:
            highest = [scorer.highest(batch.column("text")[i : i + 500].to_pylist()) for i in range(0, batch.num_rows, 500)]
            scores = shared.value.probability(np.concatenate([[], *highest]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not predicted toxic, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value.table)
        for batch in batches:
            for part in (batch[i : i + 500] for i in range(0, batch.num_rows, 500)):
                scores = shared.value.probability(scorer.highest(part.column(place).to_pylist()))
                yield part.filter(pa.array(scores < 0.5))

    return docs.mapInArrow(clean, docs.schema)
