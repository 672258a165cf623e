"""Language identification, word first.

A known word scores by its log frequency in each language. A word that was not
seen in training backs off to its longest character n-grams that were: five
characters, then four, down to single letters. The text's language is the one
with the highest sum over all words.

Training counts words per language over labelled texts. The model holds the
most frequent words and n-grams of each language only (``words`` and ``ngrams``,
shared out equally), which bounds what every task loads; all other words are
scored by backing off.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import add_struct, column, least_counts

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
# Runs of text between spaces that a Python worker remembers, and the longest worth it.
MEMO_ENTRIES, MEMO_CHARS = 400_000, 40
# Counts kept per task before they are handed on, and characters of a text taken at a time.
FLUSH_WORDS, BLOCK_CHARS = 300_000, 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per language (one column each) of words and, by length, of character n-grams."""

    languages: tuple[str, ...]
    words: dict[str, int]
    ngrams: dict[str, int]
    word_scores: np.ndarray
    ngram_scores: np.ndarray
    longest: int


def _words(text: str) -> list[str]:
    """The runs of letters; number signs such as ``½`` are not letters."""
    found = LETTERS.findall(text)
    return found if all(map(str.isalpha, found)) else "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def _blocks(text: str) -> Iterator[list[str]]:
    """The runs between spaces, a bounded part of the text at a time."""
    begin = 0
    while begin < len(text):
        end = text.find(" ", begin + BLOCK_CHARS) if len(text) - begin > BLOCK_CHARS else -1
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def flush() -> pa.RecordBatch:
        clean: Counter = Counter()
        for lang, runs in counts.items():
            for run, n in runs.items():
                for word in _words(run.lower()):
                    clean[lang, word] += n
        counts.clear()
        langs, words = zip(*clean, strict=True) if clean else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(clean.values(), pa.int64())], ["lang", "word", "n"])

    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1), strict=True):
            for runs in _blocks(text.as_py()):
                counts.setdefault(lang.as_py(), Counter()).update(runs)
        if sum(map(len, counts.values())) > FLUSH_WORDS:
            yield flush()
    yield flush()


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 20_000,
    words: int = 40_000,
    ngrams: int = 60_000,
    longest: int = 5,
) -> LanguageModel:
    """A model of the languages in ``lang``; rows with a NULL text or language are left out.

    Fitted on about ``texts_per_language`` texts of each language (all, if there are
    fewer), drawn by a hash of the text. ``words`` and ``ngrams`` bound the model; each
    language has an equal share of them, however few texts it has.
    """
    rows = labelled.where(column(text).isNotNull() & column(lang).isNotNull()).select(column(text).alias("text"), column(lang).cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), {}, {}, np.zeros((0, 0)), np.zeros((0, 0)), longest)
    scale = 1 << 30
    share = F.create_map(*[x for name, n in sizes.items() for x in (F.lit(name), F.lit(int(scale * min(1.0, texts_per_language / n))))])
    if max(sizes.values()) > texts_per_language:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(scale)) < share[F.col("lang")])
    counts = rows.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    by_word = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    by_word = by_word.checkpoint()
    top = _most_frequent(by_word, "word", words // len(sizes))

    padded = F.concat(F.lit("<"), F.col("word"), F.lit(">"))
    size = F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("size")
    pieces = (
        by_word.select(F.explode("by").alias("lang", "n"), padded.alias("w"), size)
        .where("length(w) >= size")
        .select("lang", "n", F.explode(F.expr("transform(sequence(1, length(w) - size + 1), i -> substr(w, i, size))")).alias("piece"))
        .groupBy("piece", "lang")
        .agg(F.sum("n").alias("n"))
        .groupBy("piece")
        .agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    )
    top_pieces = _most_frequent(pieces.checkpoint(), "piece", ngrams // len(sizes))

    languages = tuple(sorted(sizes))
    return LanguageModel(
        languages,
        {r["word"]: i for i, r in enumerate(top)},
        {r["piece"]: i for i, r in enumerate(top_pieces)},
        _log_scores(top, languages),
        _log_scores(top_pieces, languages),
        longest,
    )


def _most_frequent(counted: DataFrame, name: str, share: int) -> list:
    """The rows that are among the ``share`` most frequent of any language, in alphabetical order."""
    least = least_counts(counted.select(F.explode("by").alias("part", "n")), share)
    if not least:
        return []
    limits = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    rows = counted.where(F.exists(F.map_entries("by"), lambda e: e["value"] >= limits[e["key"]]))
    return sorted(rows.collect(), key=lambda r: r[name])


def _log_scores(rows: list, languages: tuple[str, ...]) -> np.ndarray:
    """Log frequency per language with half a count added to each."""
    counts = np.array([[r["by"].get(lang, 0) for lang in languages] for r in rows], float).reshape(len(rows), len(languages)) + 0.5
    return np.log(counts / counts.sum(axis=0))


class _Scores(dict):
    """Row numbers of the scores of runs of text; row 0 is for runs without letters."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages) + 1))
        self.size = 1

    def word(self, word: str) -> np.ndarray:
        model = self.model
        if (row := model.words.get(word)) is not None:
            return model.word_scores[row]
        padded = f"<{word}>"
        for n in range(min(model.longest, len(padded)), 0, -1):
            if known := [row for i in range(len(padded) - n + 1) if (row := model.ngrams.get(padded[i : i + n])) is not None]:
                return np.add.reduce(model.ngram_scores.take(known, axis=0), axis=0) / len(known)
        return np.zeros(len(model.languages))

    def __missing__(self, run: str) -> int:
        words = [run] if run.isalpha() else _words(run)
        if not words:
            row = 0
        else:
            row = self.size
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[row, 0] = len(words)
            self.table[row, 1:] = self.word(words[0]) if len(words) == 1 else sum(map(self.word, words))
            self.size += 1
        self[run] = row
        return row

    def forget(self) -> None:
        self.clear()
        self.size = 1

    def total(self, text: str) -> np.ndarray:
        total = np.zeros(len(self.model.languages) + 1)
        for runs in _blocks(text.lower()):
            for begin in range(0, len(runs), 1 << 16):
                some = runs[begin : begin + (1 << 16)]
                if self.size > MEMO_ENTRIES:
                    self.forget()
                rows = np.fromiter(map(self.__getitem__, some), np.int64, len(some))
                total += self.table[rows].sum(axis=0)
        return total


def predict(scores: _Scores, text: str | None) -> tuple[str, float]:
    """The text's language and how sure it is, from 0 to 1; ``und`` and 0 without letters."""
    total = scores.total(text or "")
    if not total[0] or not scores.model.languages:
        return UNKNOWN, 0.0
    # The words of a text are not independent: evidence counts by the root of their number.
    ranked = total[1:] / np.sqrt(total[0])
    best = int(ranked.argmax())
    return scores.model.languages[best], float(1 / np.exp(ranked - ranked[best]).sum())


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language of the whole text and its score.

    A NULL text, or one without a letter, is ``und`` with score 0. All rows are
    kept; input columns that have the new names give way. Ties go to the language
    that comes first in the alphabet.
    """

    @F.arrow_udf(f"struct<`{names[0]}`: string, `{names[1]}`: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Scores(model)
        for texts in batches:
            langs, values = zip(*(predict(known, t.as_py()) for t in texts), strict=True) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(values, pa.float64())], list(names))

    # Marked so that Spark doesn't run it again for a filter on its result.
    return add_struct(docs, predicted.asNondeterministic()(column(text)), list(names))
