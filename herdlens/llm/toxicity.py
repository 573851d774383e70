"""Toxic texts by a small convolutional network over hashed words, trained with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.llm.banding import broadcast_if_few
from herdlens.llm.language import UNKNOWN, LanguageModel, language_of, parts
from herdlens.llm.language import train as train_language
from herdlens.llm.samples import bounded_sample, part_of
from herdlens.session import cut_lineage

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")

BUCKETS = 1 << 16
BEGINNINGS = (3, 4, 5, 6)  # bytes; a word is known by all of its letters and by its first few
SIZE = 16  # numbers in a word's vector
WIDTHS = (1, 2, 3)  # words that a filter sees at once
FILTERS = 8  # of each width

EPOCHS = 12
STEP = 0.1
LEAST_ERROR = 0.01  # texts judged so well teach nothing more
DECAY = 1e-4
LEAST_TEXTS = 3  # letters seen in fewer labelled texts teach nothing about others

START_TEXTS = 4_000  # the network starts from about so many texts, then learns from all
CALIBRATION_PARTS = 4
MISSED = 2.0
OTHER_LANGUAGES = 0.1  # weight of a text in the calibration of a language that isn't its own


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def pieces(word: str) -> list[int]:
    """Buckets of the whole word and of its beginnings, as many for every word."""
    data = word.encode("utf-8", "surrogatepass")
    return [crc32(data) % BUCKETS, *[crc32(data[:n], n) % BUCKETS for n in BEGINNINGS]]


def numbered(texts: list[list[str]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The pieces of every distinct word, and every text as numbers of its words."""
    numbers: dict[str, int] = {}
    rows = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in text), np.int64, len(text)) for text in texts]
    return np.array([pieces(w) for w in numbers] or np.empty((0, 1 + len(BEGINNINGS))), np.int64), rows


@dataclass
class Network:
    vectors: np.ndarray  # (BUCKETS, SIZE); a word's vector is the sum of its pieces' vectors
    filters: list[np.ndarray]  # (width, SIZE, FILTERS) for every width
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.bias, self.output, self.offset]

    def copy(self) -> Network:
        return Network(self.vectors.copy(), [f.copy() for f in self.filters], self.bias.copy(), self.output.copy(), self.offset.copy())

    def table(self) -> np.ndarray:
        """All weights in rows of ``SIZE``: a row for each piece's vector, then the others."""
        flat = np.concatenate([w.ravel() for w in self.weights()])
        return np.append(flat, np.zeros(-len(flat) % SIZE)).reshape(-1, SIZE)

    def with_table(self, table: np.ndarray) -> Network:
        """A network of the same shape with the weights of ``table``."""
        ends = np.cumsum([w.size for w in self.weights()])
        vectors, *filters, bias, output, offset = [
            part.reshape(w.shape).copy() for part, w in zip(np.split(table.ravel(), ends), self.weights())]
        return Network(vectors, filters, bias, output, offset)

    def answers(self, texts: list[str]) -> np.ndarray:
        """How toxic each whole text seems, on an open scale."""
        word_pieces, rows = numbered([words_of(t) for t in texts])
        vectors = self.vectors[word_pieces].sum(axis=1)
        hidden = [np.maximum(pooled(vectors[row], self.filters)[0] + self.bias, 0) for row in rows]
        return np.array(hidden).reshape(len(rows), len(self.bias)) @ self.output + self.offset[0]


@dataclass(frozen=True)
class ToxicityModel:
    """``network`` is None if the examples were all alike; then every text gets the score ``constant``."""

    network: Network | None
    languages: LanguageModel
    thresholds: dict[str, float]
    steepness: float
    constant: float = 0.0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``lang`` and ``toxic`` of all labelled documents (``labels`` has ``doc_id``, ``toxic``)."""
    labels = cut_lineage(labels.select("doc_id", "toxic").where("toxic is not null"))
    return docs.select("doc_id", "text", "lang").where("text is not null").join(broadcast_if_few(labels), "doc_id").drop("doc_id")


def train(examples: DataFrame, start_texts: int = START_TEXTS) -> ToxicityModel:
    """Learn from all ``labelled_texts``; a quarter of them only sets each language's threshold.

    The network starts from about ``start_texts`` texts. If there are more, every task then goes on
    learning from its own share of all texts, and the changes are averaged. ``lang`` teaches the
    model to tell languages apart, so that later texts need no label.
    """
    examples = examples.withColumn("held", part_of(F.col("text"), CALIBRATION_PARTS) == 0)
    counts = {(r.held, r.toxic): r["count"] for r in examples.groupBy("held", "toxic").count().collect()}
    learned = {toxic: n for (held, toxic), n in counts.items() if not held}
    first = cut_lineage(bounded_sample(examples, F.col("text"), start_texts))
    languages = train_language(first)
    if len(learned) < 2:
        return ToxicityModel(None, languages, {}, 1.0, float(next(iter(learned), 0)))
    rows = first.where("not held").select("text", "toxic").orderBy(F.xxhash64("text"), "toxic").collect()
    weights = class_weights(learned[1] / sum(learned.values()))
    network, rates = fit([words_of(r.text) for r in rows], [r.toxic for r in rows], weights)
    if sum(counts.values()) > start_texts:
        network = learn_everywhere(examples.where("not held"), network, rates, weights)

    answers, toxic, langs, times = held_answers(examples.where("held"), network, languages)
    thresholds = {lang: threshold(answers, toxic, times * np.where(langs == lang, 1, OTHER_LANGUAGES)) for lang in [*languages.languages, UNKNOWN]}
    margins = answers - np.array([thresholds[lang] for lang in langs])
    return ToxicityModel(network, languages, thresholds, steepness(margins, toxic, times))


def class_weights(share: float) -> dict[int, float]:
    """Both labels count the same in total, however rare one is."""
    return {0: 0.5 / (1 - share), 1: 0.5 / share}


def learn_everywhere(examples: DataFrame, start: Network, rates: Rates, weights: dict[int, float]) -> Network:
    """Let every task learn from its texts, beginning with ``start``, and average what they changed.

    A row of weights is averaged over the tasks that changed it. Only such rows, at most
    one network, reach the driver.
    """
    squares = [rates.of(w) for w in start.weights()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = start.copy()
        own = Rates({id(w): s.copy() for w, s in zip(net.weights(), squares)})
        seen = np.zeros(BUCKETS, np.int64)
        for batch in parts(batches):
            word_pieces, rows = numbered([words_of(t) for t in batch.column("text").to_pylist()])
            count_pieces(seen, word_pieces, rows)
            known = (seen >= LEAST_TEXTS)[:, None]
            learn(net, own, word_pieces, rows, batch.column("toxic").to_pylist(), range(len(rows)), weights, known)
        changes = net.table() - start.table()
        changed = np.flatnonzero(changes.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(changed), *[pa.array(c) for c in changes[changed].T]], ["row", *columns])

    columns = [f"c{i}" for i in range(SIZE)]
    found = (examples.select("text", "toxic").mapInArrow(run, ", ".join(["row long", *[f"{c} double" for c in columns]]))
             .groupBy("row").agg(*[F.avg(c) for c in columns]).collect())
    table = start.table()
    if found:
        changes = np.array(found)
        table[changes[:, 0].astype(np.int64)] += changes[:, 1:]
    return start.with_table(table)


def held_answers(held: DataFrame, network: Network, languages: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The network's answers to texts, to three decimals, with their labels, languages and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            answers = network.answers(batch.column("text").to_pylist()).round(3)
            yield pa.RecordBatch.from_arrays([pa.array(answers), batch.column("toxic"), batch.column("lang")], ["answer", "toxic", "lang"])

    rows = (held.select("text", F.col("toxic").cast("int").alias("toxic"), language_of(languages)("text")["lang"].alias("lang"))
            .mapInArrow(run, "answer double, toxic int, lang string").groupBy("answer", "toxic", "lang").count()
            .orderBy("answer", "toxic", "lang").collect())
    return (np.array([r.answer for r in rows]), np.array([r.toxic for r in rows], bool),
            np.array([r.lang for r in rows], object), np.array([r["count"] for r in rows], float))


def threshold(answers: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """Where toxic and other texts part with the fewest mistakes, in the middle of the widest such gap; 0 without both.

    A missed toxic text counts as ``MISSED`` false alarms.
    """
    if toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(answers)
    answers, toxic, weights = answers[order], toxic[order], weights[order]
    missed, alarms = np.cumsum(weights * toxic), np.cumsum((weights * ~toxic)[::-1])[::-1]
    errors = MISSED * missed[:-1] + alarms[1:]
    gaps = np.where(errors <= errors.min(initial=np.inf) + 1e-9, np.diff(answers), -1)
    best = int(gaps.argmax())
    return float((answers[best] + answers[best + 1]) / 2)


def steepness(margins: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> float:
    """The factor under which margins, as chances, fit the labels best."""
    def loss(factor: float) -> float:
        return -(times * np.log(np.clip(sigmoid(factor * np.where(toxic, margins, -margins)), 1e-9, 1))).sum()
    return float(min(np.geomspace(0.1, 10, 40), key=loss))


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely every whole text is toxic: ``id``, ``score`` (0 to 1) and ``toxic`` (1 from a score of 0.5 on).

    Only the text is looked at; its language, which sets the threshold, is told from it too.
    Rows map one to one. NULL counts as an empty text, which gets the score of a text without words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select("id", "text", language_of(model.languages)("text")["lang"].alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            scores = np.full(batch.num_rows, model.constant)
            if model.network:
                limits = np.array([model.thresholds[lang] for lang in batch.column("lang").to_pylist()])
                scores = sigmoid(model.steepness * (model.network.answers(batch.column("text").to_pylist()) - limits))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["id", "score", "toxic"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double, toxic int")


def pooled(words: np.ndarray, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The greatest answer of every filter over a text's word vectors, and where it stands.

    A text is followed by empty words, so that the widest filter fits even a text without words.
    """
    best, places = [], []
    padded = np.vstack([words, np.zeros((max(WIDTHS), SIZE), words.dtype)])
    for width, weights in zip(WIDTHS, filters):
        n = len(padded) - width + 1
        answers = sum(padded[j:j + n] @ weights[j] for j in range(width))
        at = answers.argmax(axis=0)
        places.append(at)
        best.append(answers[at, np.arange(FILTERS)])
    return np.concatenate(best), np.concatenate(places)


def count_pieces(seen: np.ndarray, word_pieces: np.ndarray, rows: list[np.ndarray]) -> None:
    """Add to ``seen`` in how many of the texts each piece occurs."""
    for row in rows:
        seen[np.unique(word_pieces[np.unique(row)])] += 1


def fit(texts: list[list[str]], labels: list[int], weight: dict[int, float], seed: int = 1) -> tuple[Network, Rates]:
    """Train a new network."""
    r = np.random.default_rng(seed)
    word_pieces, rows = numbered(texts)
    seen = np.zeros(BUCKETS, np.int64)
    count_pieces(seen, word_pieces, rows)
    known = (seen >= LEAST_TEXTS)[:, None]
    net = Network(r.normal(0, 0.1, (BUCKETS, SIZE)) * known, [r.normal(0, 0.3, (w, SIZE, FILTERS)) for w in WIDTHS],
                  np.zeros(FILTERS * len(WIDTHS)), r.normal(0, 0.3, FILTERS * len(WIDTHS)), np.zeros(1))
    rates = Rates({})
    for _ in range(EPOCHS):
        learn(net, rates, word_pieces, rows, labels, r.permutation(len(rows)), weight, known)
    return net, rates


def learn(net: Network, rates: Rates, word_pieces: np.ndarray, rows: list[np.ndarray], labels: list[int],
          order: Iterable[int], weight: dict[int, float], known: np.ndarray) -> None:
    """Go through the texts once by stochastic gradient descent with a step of its own for every weight (AdaGrad)."""
    for at in order:
        row = rows[at]
        words = net.vectors[word_pieces[row]].sum(axis=1)
        values, places = pooled(words, net.filters)
        hidden = np.maximum(values + net.bias, 0)
        error = (sigmoid(hidden @ net.output + net.offset[0]) - labels[at]) * weight[labels[at]]
        if abs(error) < LEAST_ERROR:
            continue
        back = error * net.output * (hidden > 0)
        rates.step(net.output, slice(None), error * hidden + DECAY * net.output)
        rates.step(net.bias, slice(None), back)
        rates.step(net.offset, slice(None), np.array([error]))
        if not len(row):
            continue
        touched, pulls = [], []
        for w, width in enumerate(WIDTHS):
            mine = slice(w * FILTERS, (w + 1) * FILTERS)
            seen_at = places[mine, None] + np.arange(width)  # the words that each filter answered to
            real = (seen_at < len(row))[:, :, None]
            seen_at = np.minimum(seen_at, len(row) - 1)
            error_of = back[mine, None, None] * real
            touched.append(word_pieces[row[seen_at]].reshape(-1))
            pulls.append(np.repeat((error_of * net.filters[w].transpose(2, 0, 1)).reshape(-1, SIZE), word_pieces.shape[1], axis=0))
            rates.step(net.filters[w], slice(None), (error_of * words[seen_at]).transpose(1, 2, 0) + DECAY * net.filters[w])
        ids, which = np.unique(np.concatenate(touched), return_inverse=True)
        gradient = np.zeros((len(ids), SIZE))
        np.add.at(gradient, which, np.concatenate(pulls))
        rates.step(net.vectors, ids, gradient * known[ids])


class Rates:
    """Steps that shrink for every weight by the gradients it has seen (AdaGrad)."""

    def __init__(self, squares: dict[int, np.ndarray]):
        self.squares = squares

    def of(self, weights: np.ndarray) -> np.ndarray:
        return self.squares.setdefault(id(weights), np.full_like(weights, 1e-2))

    def step(self, weights: np.ndarray, at, gradient: np.ndarray) -> None:
        total = self.of(weights)
        total[at] += gradient**2
        weights[at] -= STEP * gradient / np.sqrt(total[at])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
