"""Language identification, words first.

A word seen in training is scored by its log frequency in each language.  An
unseen word falls back to its character n-grams, the longest length at which any
is known, down to single letters.  A text's language is the one with the highest
sum over all its words.

The model is fitted on a bounded sample of labelled texts
(``rows_per_language``), so its size does not grow with the corpus; the number
of languages is taken to be small.

A run of more than ``PIECE`` letters, as in scripts without spaces, is taken as
several words of up to ``PIECE`` letters, so every letter counts.

Defined cases: a null text or one without a letter is ``und`` with score 0.
Rows whose language is null do not train.  Equal sums go to the language that
sorts first.  Without training rows every text is ``und``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.llm.samples import bounded_sample
from caskcast.llm.text_arrays import text_function, text_pieces

UNKNOWN = "und"
LONGEST = 5
PIECE = 50
_LETTERS = rf"\p{{L}}{{1,{PIECE}}}"
_WORD = regex.compile(_LETTERS)
_CACHED_WORDS = 100_000


def word_grams(word: str, n: int) -> list[str]:
    """The word's character n-grams, its edges marked; single letters go without marks."""
    padded = f"^{word}$" if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: of known words, and of n-grams by length."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def back_off(self, word: str) -> np.ndarray:
        """The scores of an unseen word by its longest known n-grams."""
        for n in range(LONGEST, 0, -1):
            rows = [self.grams[g] for g in word_grams(word, n) if g in self.grams]
            if rows:
                return self.gram_scores[rows].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class _Rows(dict):
    """Words to rows of a growing table of scores; it forgets unseen words when there are too many."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.n = model, len(model.words)
        self.table = np.concatenate([model.word_scores, np.zeros((_CACHED_WORDS, len(model.languages)), np.float32)])

    def __missing__(self, word: str) -> int:
        row = self.n
        self.table[row] = self.model.back_off(word)
        self[word] = row
        self.n += 1
        return row

    def scores(self, text: str) -> tuple[int, np.ndarray]:
        words = _WORD.findall(text.lower())
        total = np.zeros(len(self.model.languages))
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            if self.n + len(part) > len(self.table):
                self.clear()
                self.update(self.model.words)
                self.n = len(self.model.words)
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0)
        return len(words), total


def _log_rates(counts: dict[str, Counter], languages: list[str], least: int) -> tuple[dict[str, int], np.ndarray]:
    """Known items and their smoothed log frequencies, each row less its mean."""
    total: Counter = Counter()
    for c in counts.values():
        total.update(c)
    items = {x: i for i, x in enumerate(sorted(x for x, n in total.items() if n >= least))}
    table = np.array([[counts[lang][x] for lang in languages] for x in items], float).reshape(len(items), len(languages))
    sizes = np.array([sum(counts[lang].values()) for lang in languages], float)
    rates = np.log((table + 0.1) / (sizes + 0.1 * max(1, len(items))))
    return items, (rates - rates.mean(axis=1, keepdims=True)).astype(np.float32)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        rows_per_language: int = 1_000) -> LanguageModel:
    """Fit on texts whose language is given."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    words = (bounded_sample(known, key, lang, rows_per_language)
             .select(F.col(lang).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text), F.lit(_LETTERS), F.lit(0))).alias("word"))
             .groupBy("lang", "word").count())
    by_word: dict[str, Counter] = defaultdict(Counter)
    by_gram: dict[int, dict[str, Counter]] = {n: defaultdict(Counter) for n in range(1, LONGEST + 1)}
    for r in words.toLocalIterator():
        by_word[r["lang"]][r["word"]] = r["count"]
        for n, counts in by_gram.items():
            for gram in word_grams(r["word"], n):
                counts[r["lang"]][gram] += r["count"]
    languages = sorted(by_word)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0), np.float32), {}, np.zeros((0, 0), np.float32))
    known_words, word_scores = _log_rates(by_word, languages, 2)
    grams: dict[str, int] = {}
    tables = [np.zeros((0, len(languages)), np.float32)]
    for counts in by_gram.values():
        items, table = _log_rates(counts, languages, 5)
        grams.update({g: len(grams) + i for g, i in items.items()})
        tables.append(table)
    return LanguageModel(languages, known_words, word_scores, grams, np.concatenate(tables))


def identify(text: Column, model: LanguageModel) -> Column:
    """Each text's ``lang_pred`` and ``score``, the probability of that language, as a struct."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], pa.Array]:
        table, languages = _Rows(shared.value), shared.value.languages

        def each(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for value in texts:
                n, total = 0, np.zeros(len(languages))
                for piece in text_pieces(value.as_py() or ""):
                    more, part = table.scores(piece)
                    n, total = n + more, total + part
                n = n if languages else 0
                best = int(total.argmax()) if n else 0
                names.append(languages[best] if n else UNKNOWN)
                scores.append(float(1 / np.exp(total - total[best]).sum()) if n else 0.0)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

        return each

    return text_function(start, "lang_pred string, score double")(text)
