"""Token counts by byte-pair merging with a heap and a linked list.

Counts equal the number of tokens that a SentencePiece BPE model gives a text,
without making the tokens: a text starts as one symbol per character, each merge
of the best adjacent pair lowers the count by one, and characters that the
vocabulary lacks count as their UTF-8 bytes.

No piece of such a vocabulary joins the end of a word to the space after it, so
each word, with the spaces before it, is merged on its own and its count is kept
for the next time it occurs.

Defined cases: a null or empty text has 0 tokens.  Strings that look like
control tokens are plain text.  A model that rewrites characters before it
splits them is refused with ``ValueError``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from caskcast.llm.text_arrays import text_function, text_pieces

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*")
_CACHED_WORDS = 400_000


def read_ranks(model_path: str) -> dict[str, float]:
    """The vocabulary's pieces with their ranks; the lowest is merged first."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    if model.normalize(" ﬁ  Á ") != f"{_SPACE * 2}ﬁ{_SPACE * 2}Á{_SPACE}":
        raise ValueError(f"{model_path} changes characters before it splits them")
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if any(_SPACE in piece.lstrip(_SPACE) for piece in ranks):
        raise ValueError(f"{model_path} has pieces that go on after a space")
    return ranks


def count_merged(word: str, ranks: dict[str, float]) -> int:
    """The number of tokens left when no adjacent pair can be merged any more."""
    symbols: list[str | None] = list(word)
    costs = [1 if s in ranks else len(s.encode()) for s in word]
    count, n = sum(costs), len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        left, j = symbols[i], after[i]
        if left is None or j >= n or len(pair) != len(left) + len(symbols[j]) or left + symbols[j] != pair:
            continue  # one of the two has been merged since
        count -= costs[i] + costs[j] - 1
        symbols[i], symbols[j], costs[i] = pair, None, 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (new := pair + symbols[k]) in ranks:
                heappush(heap, (ranks[new], i, new))
        if (h := before[i]) >= 0 and (new := symbols[h] + pair) in ranks:
            heappush(heap, (ranks[new], h, new))
    return count


class _Counts(dict):
    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        count = count_merged(word, self.ranks)
        if len(word) < 64:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def of(self, text: str) -> int:
        count = 0
        for i, piece in enumerate(text_pieces(text)):
            marked = (piece if i else " " + piece).replace(" ", _SPACE)
            count += sum(map(self.__getitem__, _WORD.findall(marked)))
        return count if text else 0


def count_tokens(text: Column, model_path: str) -> Column:
    """The number of tokens of each text; every worker must be able to open ``model_path``."""
    def start() -> Callable[[pa.Array], pa.Array]:
        counts = _Counts(read_ranks(model_path))
        return lambda texts: pa.array([counts.of(t.as_py() or "") for t in texts], pa.int64())

    return text_function(start, "long")(text)
