"""Quality rules: which documents are worth keeping, judged line by line.

Fixed rules first reject documents with few words or mostly repeated words. The others are labelled
line by line by a linear-chain conditional random field: each line is content or boilerplate, depending
on its own looks and on its neighbours' labels. Viterbi decoding finds the most likely labels of all
lines together, and a document stays if enough of its words stand in content lines.

The field is trained here on documents with a quality label, whose lines all take that label. It sees
at most TRAINING_DOCUMENTS of them, and of a long one a stretch of TRAINING_LINES lines that begins anywhere,
so that it also learns how documents end. The rules and the decoding see every line of every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.llm.words import slices, split_words
from radtrack.sources.tables import read_table

FEWEST_WORDS = 50
MOST_REPEATED_SHARE = 0.5
CONTENT_SHARE = 0.5
#: Labelled documents the field is trained on, and lines taken from each of them.
TRAINING_DOCUMENTS = 2000
TRAINING_LINES = 200

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | (np.arange(256) >= 97) & (np.arange(256) <= 122) | (np.arange(256) >= 0xC0)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_STOP = np.isin(np.arange(256), list(b".!?:;\""))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


@dataclass
class Measures:
    """Counts for each document, and looks of each line with the first line of each document."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    line_words: np.ndarray
    looks: np.ndarray
    first: np.ndarray


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeated_words(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the words that stand in a window of three words found twice or more in the same document."""
    n = len(codes) - 2
    marks = np.zeros(len(codes), bool)
    if n < 1:
        return marks
    pairs = codes[:-1].astype(np.int64) << 31 | codes[1:]
    if codes.max() < 1 << 21:
        triples = codes[:n].astype(np.int64) << 42 | codes[1:-1].astype(np.int64) << 21 | codes[2:]
    else:
        triples = np.unique(pairs, return_inverse=True)[1][:n].astype(np.int64) << 31 | codes[2:]
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(doc[:n] == doc[2:])
    at = at[np.argsort(triples[at], kind="stable")]  # equal windows of one document come to stand side by side
    same = (triples[at[1:]] == triples[at[:-1]]) & (doc[at[1:]] == doc[at[:-1]])
    found = np.concatenate([at[1:][same], at[:-1][same]])
    for k in range(3):
        marks[found + k] = True
    return marks


def measure(texts: pa.Array) -> Measures:
    """Count words, symbols and repeats of whole texts. Null texts count as empty."""
    docs = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b"\n".join([*docs, b""]), np.uint8)
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, docs), np.int64, len(docs)) + 1)])
    ends = np.flatnonzero(data == 0x0A)  # every text ends with a line feed of its own
    lines = np.concatenate([[0], ends + 1])
    first = np.searchsorted(lines, bounds)

    words = split_words(texts)
    codes = words.array().dictionary_encode().indices.to_numpy()
    repeated = _repeated_words(codes, words.first)
    blank = np.isin(data, list(b" \t\n\x0b\x0c\r"))
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    line_first = np.searchsorted(begins, lines)
    line_words = np.diff(line_first)

    whole = pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(lines.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    owner = np.repeat(np.arange(len(docs)), np.diff(first))
    code = owner.astype(np.int64) * max(1, len(whole.dictionary)) + whole.indices.to_numpy()
    again = np.ones(len(code), bool)
    again[np.unique(code, return_index=True)[1]] = False
    again &= line_words > 0

    some = np.maximum(line_words, 1)
    symbols = _sums(_SYMBOLS[data], lines)
    letters = np.maximum(_sums(_LETTER[data], lines), 1)
    last = data[np.maximum(ends - 1, 0)]
    looks = np.stack([
        np.ones(len(ends)), np.minimum(symbols / some, 1), _sums(_UPPER[data], lines) / letters > 0.5,
        _sums(repeated, line_first) / some, again, line_words == 0, line_words < 4,
        np.minimum(_sums(_DIGIT[data], lines) / letters, 1), _STOP[last], np.minimum(np.log1p(line_words) / 5, 1.5),
    ], axis=1)
    return Measures(words.counts(), _sums(~blank & ~_CONTINUES[data], bounds), _sums(_SYMBOLS[data], bounds),
                    _sums(again, first), _sums(repeated, words.first), line_words, looks, first)


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """Line numbers by place: the first lines of all documents, then the second ones, and so on."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    falling = -sizes[order]
    return [first[order[:np.searchsorted(falling, -place)]] + place for place in range(int(sizes.max(initial=0)))]


class LineField:
    """A linear-chain conditional random field with the labels 0 (boilerplate) and 1 (content)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves

    def _scores(self, looks: np.ndarray) -> np.ndarray:
        return np.stack([np.zeros(len(looks)), looks @ self.weights], axis=1)

    def label(self, looks: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels of all lines together (Viterbi); content wins ties."""
        best, steps = self._scores(looks), _steps(first)
        came = np.zeros(best.shape, np.int8)
        for before, now in zip(steps, steps[1:]):
            ways = best[before[:len(now)], :, None] + self.moves
            came[now] = ways[:, 1] >= ways[:, 0]
            best[now] += ways.max(axis=1)
        labels = (best[:, 1] >= best[:, 0]).astype(np.int8)
        for before, now in zip(steps[-2::-1], steps[:0:-1]):
            labels[before[:len(now)]] = came[now, labels[now]]
        return labels

    @classmethod
    def train(cls, looks: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 150) -> LineField:
        """Maximise the likelihood of the labels by gradient steps over all sequences."""
        steps = _steps(first)
        theta = np.zeros(looks.shape[1] + 4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        share = np.maximum(labels.mean(), 1e-9), np.maximum(1 - labels.mean(), 1e-9)
        balance = np.where(labels == 1, 0.5 / share[0], 0.5 / share[1])
        seen = np.zeros((2, 2))
        for before, now in zip(steps, steps[1:]):
            np.add.at(seen, (labels[before[:len(now)]], labels[now]), balance[now])
        for turn in range(1, rounds + 1):
            field = cls(theta[:-4], theta[-4:].reshape(2, 2))
            scores = field._scores(looks)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for before, now in zip(steps, steps[1:]):
                ahead[now] += np.logaddexp.reduce(ahead[before[:len(now)], :, None] + field.moves, axis=1)
            for before, now in zip(steps[-2::-1], steps[:0:-1]):
                behind[before[:len(now)]] = np.logaddexp.reduce(
                    field.moves + (behind[now] + scores[now])[:, None], axis=2)
            total = np.logaddexp.reduce(ahead + behind, axis=1)
            content = np.exp(ahead[:, 1] + behind[:, 1] - total)
            expected = np.zeros((2, 2))
            for before, now in zip(steps, steps[1:]):
                both = ahead[before[:len(now)], :, None] + field.moves + (behind[now] + scores[now])[:, None]
                expected += (np.exp(both - total[now, None, None]) * balance[now, None, None]).sum(axis=0)
            slope = np.concatenate([looks.T @ ((labels - content) * balance), (seen - expected).ravel()]) / len(looks)
            slope -= 1e-4 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            theta = theta + 0.2 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
        return cls(theta[:-4], theta[-4:].reshape(2, 2))


def training_stretch(n_lines: int, place: int) -> slice:
    """The lines of a document to train on: all, or a stretch whose start the number `place` decides."""
    return slice(start := place % max(1, n_lines - TRAINING_LINES + 1), start + TRAINING_LINES)


def train_field(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField | None:
    """Train on a bounded number of documents labelled 0 or 1 in `quality`; none if a label is missing.

    Of all labelled documents, those with the smallest hashes of their ids are taken, the same in every run.
    """
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = measure(rows.column("text"))
            looks = [found.looks[a:b][training_stretch(b - a, place)].ravel()
                     for a, b, place in zip(found.first, found.first[1:], rows.column("place").to_pylist())]
            yield pa.record_batch({"good": rows.column("good"), "looks": pa.array(looks, pa.list_(pa.float64()))})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("good", "text", F.xxhash64("doc_id", F.lit("stretch")).alias("place")) \
        .mapInArrow(run, "good int, looks array<double>").collect()
    if len({r.good for r in rows}) < 2:
        return None
    width = measure(pa.array(["x"])).looks.shape[1]
    sequences = [np.array(r.looks).reshape(-1, width) for r in rows]
    sizes = [len(s) for s in sequences]
    return LineField.train(np.concatenate(sequences), np.concatenate([[0], np.cumsum(sizes)]),
                           np.repeat([r.good for r in rows], sizes))


def _judge(texts: pa.Array, field: LineField | None) -> tuple[Measures, np.ndarray, np.ndarray]:
    """Measures, whether the fixed rules reject, and the share of words in content lines."""
    found = measure(texts)
    failed = (found.n_words < FEWEST_WORDS) | (found.n_repeat_words > MOST_REPEATED_SHARE * found.n_words)
    if field is None:
        return found, failed, np.ones(len(failed))
    content = _sums(found.line_words * field.label(found.looks, found.first), found.first)
    return found, failed, content / np.maximum(found.n_words, 1)


def judge_documents(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Counts and verdict of every row. Null and empty texts have no words and are not kept.

    Repeated rows are judged alike. Without a field, the fixed rules alone decide.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found, failed, share = _judge(rows.column("text"), field)
            counts = {name: pa.array(getattr(found, name), pa.int64())
                      for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
            yield pa.record_batch({"doc_id": rows.column("doc_id"), **counts, "base_failed": pa.array(failed),
                                   "kept": pa.array(~failed & (share >= CONTENT_SHARE)), "content_share": pa.array(share)})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, content_share double")


def good_documents(docs: DataFrame, field: LineField | None) -> DataFrame:
    """The rows that the rules and the field keep, all columns unchanged."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            _, failed, share = _judge(rows.column("text"), field)
            yield rows.filter(pa.array(~failed & (share >= CONTENT_SHARE)))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the whole documents table, with a field trained on its labels."""
    docs = read_table(spark, folder, "documents")
    return judge_documents(docs, train_field(docs, read_table(spark, folder, "labels")))
