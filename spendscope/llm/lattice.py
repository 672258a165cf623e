"""Text likelihood under a subword lattice.

The pieces of an existing subword vocabulary have unigram probabilities. A text's
probability is the sum over all ways to cut its words into pieces, found by a
forward recursion in log space. Words are scored with the white space before
them and every text ends in one end piece, so the probabilities of all texts
sum to one at most.

The vocabulary gives the pieces and, by their order, first probabilities. These
are fitted to the corpus by expectation-maximisation over the counts of all
distinct training words. A word of the training texts has one more arc in its
lattice, for the word as a whole, weighted by its discounted frequency; the
mass that the discount frees goes to the pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column, least_counts, other_columns
from spendscope.llm.words import word_blocks
from spendscope.session import stored

END = b"\n"  # no word holds white space, so this cannot be a word
MEMO_ENTRIES, MEMO_BYTES = 500_000, 40
FLUSH_WORDS = 400_000


def vocabulary_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a sentencepiece model that lower-case text can use, and their log probabilities.

    White space before a word is one space. All 256 single bytes are pieces, so that every
    text has a probability. The model's own scores fall with the piece's rank only;
    a rank's share of a corpus is taken as inverse to it. The end piece comes last.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if piece == piece.lower() and b" " not in piece[1:]:
            scores[piece] = 1 / (10 + max(0.0, -model.get_score(i)))
    least = min(scores.values())
    for b in range(256):
        scores.setdefault(bytes([b]), least)
    scores[END] = max(scores.values()) / 10
    values = np.array(list(scores.values()))
    return list(scores), np.log(values / values.sum())


class Lattice:
    """Marginal log probabilities of words; remembers those of frequent ones."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.scores = scores.tolist()
        self.end = self.scores[pieces.index(END)]
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            if piece != END:
                self.automaton.add_word(piece.decode("latin-1"), (i, len(piece)))
        self.automaton.make_automaton()
        self.known: dict[bytes, float] = {}

    def _forward(self, unit: str) -> tuple[list[float], list[tuple[int, int, int]]]:
        """Log probability of each start of the unit, and its pieces as (end, id, length)."""
        before, scores, exp, log1p = [0.0] + [-math.inf] * len(unit), self.scores, math.exp, math.log1p
        arcs = []
        for last, (piece, length) in self.automaton.iter(unit):
            end = last + 1
            value, so_far = before[end - length] + scores[piece], before[end]
            if so_far == -math.inf:
                before[end] = value
            elif so_far > value:
                before[end] = so_far + log1p(exp(value - so_far))
            else:
                before[end] = value + log1p(exp(so_far - value))
            arcs.append((end, piece, length))
        return before, arcs

    def word(self, word: bytes) -> float:
        """Natural log of the sum over all segmentations of a word and the space before it."""
        value = self.known.get(word)
        if value is None:
            value = self._forward(" " + word.decode("latin-1"))[0][-1]
            if len(word) <= MEMO_BYTES:
                if len(self.known) >= MEMO_ENTRIES:
                    self.known.clear()
                self.known[word] = value
        return value

    def expect(self, word: bytes, count: int, into: np.ndarray) -> None:
        """Add how often each piece is expected in ``count`` occurrences of the word."""
        before, arcs = self._forward(" " + word.decode("latin-1"))
        share = [0.0] * len(before)
        share[-1] = float(count)
        # From the end backwards, each position hands its share to the pieces that end there.
        for end, piece, length in reversed(arcs):
            if share[end]:
                part = share[end] * math.exp(before[end - length] + self.scores[piece] - before[end])
                into[piece] += part
                share[end - length] += part


@lru_cache(maxsize=1)
def _lattice(pieces: tuple[bytes, ...], scores: bytes) -> Lattice:
    """A Python worker keeps its lattice, with the words that it remembers, from task to task."""
    return Lattice(list(pieces), np.frombuffer(scores))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            for words in word_blocks(text.as_py()):
                counts.update(words)
            if len(counts) > FLUSH_WORDS:
                yield flush()
    yield flush()


@dataclass(frozen=True)
class CorpusModel:
    """What scoring needs: the stored word counts, the most frequent of them at hand, and the fitted pieces."""

    counts: DataFrame
    frequent: dict[bytes, int]
    texts: int
    tokens: int
    distinct: int
    discount: float
    pieces: list[bytes]
    scores: np.ndarray

    @property
    def freed(self) -> float:
        """The share of the probability mass that the discount leaves to the pieces."""
        return self.discount * self.distinct / self.tokens if self.tokens else 1.0


def train(texts: DataFrame, model_file: str, text: str = "text", rounds: int = 1, frequent: int = 100_000) -> CorpusModel:
    """Word counts and fitted piece probabilities over all of ``texts`` (NULL texts count as empty).

    Every distinct word takes part in each of the ``rounds``. ``frequent`` bounds the
    counts that every task holds; those of other words are joined when texts are scored.
    """
    rows = texts.select(column(text).cast("binary").alias("text"))
    counts = stored(rows.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n_texts = texts.count()
    words, total, once, twice = counts.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    pieces, scores = vocabulary_pieces(model_file)
    for _ in range(rounds):
        expected = np.full(len(pieces), 0.01)
        for row in counts.mapInArrow(_expected(pieces, scores), "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            expected[row["piece"]] += row["n"]
        expected[pieces.index(END)] += n_texts
        scores = np.log(expected / expected.sum())
    least = least_counts(counts.select(F.lit("all").alias("part"), "n"), frequent).get("all", 0)
    top = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= least).collect()}
    return CorpusModel(
        counts, top, n_texts, total + n_texts, words + bool(n_texts), once / (once + 2 * twice) if once else 0.5, pieces, scores
    )


def _expected(pieces: list[bytes], scores: np.ndarray):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, into = _lattice(tuple(pieces), scores.tobytes()), np.zeros(len(pieces))
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lattice.expect(word, n, into)
        used = np.flatnonzero(into)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(into[used])], ["piece", "n"])

    return counted


def add_score(docs: DataFrame, model: CorpusModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under the lattice, ``base_score``
    that under single words with add-one smoothing. A NULL or empty text is its end alone.
    All rows are kept with their columns, except ``text`` itself and those with the new names.

    Each task scores the frequent words of its texts. For the others it emits one entry per
    text and distinct word, which meets the word's count in a join. The join brings equal words
    together, so only then are they segmented, about once each.
    """
    tokens, distinct, discount, freed = max(model.tokens, 1), model.distinct, model.discount, model.freed
    pieces, scores, ends = tuple(model.pieces), model.scores.tobytes(), model.texts

    def word_score(count: float, inside: float) -> float:
        return math.log10(max(count - discount, 0) / tokens + freed * math.exp(max(inside, -600.0))) if inside > -600 or count else inside / math.log(10) + math.log10(freed)

    whole = _lattice(pieces, scores)
    at_hand = {w: (math.log10(c + 1), word_score(c, whole.word(w))) for w, c in model.frequent.items()}
    end = word_score(ends, whole.end)

    @F.arrow_udf("array<struct<word: binary, n: long, n_tokens: long, n_known: long, base: double, score: double>>")
    def entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        made = 0
        for texts in batches:
            rare, times, ends_at, totals = [], [], [0], []
            for t in texts:
                n_tokens, known, base, score = 1, int(ends > 0), math.log10(ends + 1), end
                for words in word_blocks(t.as_py()):
                    n_tokens += len(words)
                    for word, n in Counter(words).items():
                        if (here := at_hand.get(word)) is not None:
                            known += n
                            base += n * here[0]
                            score += n * here[1]
                        else:
                            rare.append(word)
                            times.append(n)
                made += 1
                # No word holds a space: this entry joins no count, and differs from row to row to spread over the tasks.
                rare.append(b" %d" % made)
                times.append(0)
                ends_at.append(len(rare))
                totals.append((n_tokens, known, base, score))
            yield _entries(rare, times, ends_at, totals)

    @F.arrow_udf("double")
    def spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = _lattice(pieces, scores)
        for words in batches:
            coded = words.dictionary_encode()
            values = [0.0 if w.startswith(b" ") else lattice.word(w) for w in coded.dictionary.to_pylist()]
            yield pa.array(values, pa.float64()).take(coded.indices)

    names = ["n_tokens", "n_known", "base_score", "score"]
    kept = other_columns(docs, [*names, text])
    numbered = docs.select(F.struct(F.monotonically_increasing_id().alias("_row"), *kept).alias("_doc"), column(text).cast("binary").alias("_text"))
    rows = numbered.select("_doc", entries("_text").alias("_entries")).select("_doc", F.explode("_entries").alias("_e"))
    joined = rows.select("_doc", "_e.*").join(model.counts.withColumnRenamed("n", "count"), "word", "left").withColumn("pieces", spelled("word"))
    count, inside = F.coalesce("count", F.lit(0)), F.col("pieces")
    mixed = F.when(
        (inside > -600) | (count > 0), F.log10(F.greatest(count - discount, F.lit(0.0)) / tokens + freed * F.exp(F.greatest(inside, F.lit(-600.0))))
    ).otherwise(inside / math.log(10) + math.log10(freed))
    total = joined.groupBy("_doc").agg(
        F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(count > 0, F.col("n")).otherwise(0))).alias("n_known"),
        (F.max("base") + F.sum(F.col("n") * F.log10(count + 1)) - F.max("n_tokens") * math.log10(model.tokens + distinct + 1)).alias("base_score"),
        (F.max("score") + F.coalesce(F.sum(F.col("n") * mixed), F.lit(0.0))).alias("score"),
    )
    return total.select("_doc.*", *names).drop("_row")


def _entries(words: list[bytes], times: list[int], ends: list[int], totals: list[tuple]) -> pa.Array:
    """One list of entries per text; only its last entry holds the text's totals."""
    last, others = np.array(ends[1:], np.int64) - 1, np.ones(len(words), bool)
    others[last] = False
    columns = [pa.array(words, pa.binary()), pa.array(times, pa.int64())]
    for values, kind in zip(zip(*totals, strict=True), (np.int64, np.int64, np.float64, np.float64), strict=False):
        column_values = np.zeros(len(words), kind)
        column_values[last] = values
        columns.append(pa.array(column_values, mask=others))
    names = ["word", "n", "n_tokens", "n_known", "base", "score"]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))
