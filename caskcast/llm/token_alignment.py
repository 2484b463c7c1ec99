"""Align the tokens of two tokenizers: byte-level BPE and SentencePiece BPE.

Both spell the same bytes, so a text can be cut wherever tokens of both end.  The cuts
are found by divide and conquer: look from the middle of an interval outwards for a token
end that bisection also finds among the other tokenizer's ends, cut there, and go on with
both halves.  An interval without such an end is a group.  All intervals of a batch of
texts are halved together.

Two tokens are linked if their bytes overlap.  ``weigh_links`` counts over the whole
corpus in how many texts each pair of ids is linked, which shows the usual counterpart of
every token.

Defined cases: texts that are null or empty, or that a tokenizer changes, so that its
tokens spell other bytes, have no tokens, groups or links.  Strings that look like special
tokens are plain text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskcast.llm.byte_bpe import SPLIT_PATTERN
from caskcast.llm.frequent_keys import join_by_frequency
from caskcast.llm.text_arrays import text_function
from caskcast.session import new_run_root

_BATCH_CHARS = 1 << 20
ALIGNED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                     ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])))])


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones
    for themselves, the others in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        letters = byte_characters()
        vocabulary = {token: i for token, i in content["model"]["vocab"].items() if token not in special}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} does not number its tokens in the order of merging")
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece vocabulary; it puts a space before each text itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        self.tokens = {i: bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def find_cuts(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The numbers of A tokens up to each shared end, in order.

    ``bounds`` holds those of the texts' ends, which are shared, and a leading 0.
    """
    found, low, high = [bounds[1:]], bounds[:-1], bounds[1:]
    while len(low):
        middle, cut, left = (low + high) // 2, np.full(len(low), -1), np.arange(len(low))
        for step in count():
            left = left[(cut[left] < 0) & (step <= (high - low)[left] // 2)]
            if not len(left):
                break
            for side in {step, -step}:
                at = middle[left] + side
                inside = (at > low[left]) & (at < high[left]) & (cut[left] < 0)
                at, of = at[inside], left[inside]
                ends = ends_a[at - 1]
                shared = ends_b[np.searchsorted(ends_b, ends)] == ends
                cut[of[shared]] = at[shared]
        halved = cut >= 0
        low, cut, high = low[halved], cut[halved], high[halved]
        found.append(cut)
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
        low, high = low[high - low > 1], high[high - low > 1]
    return np.sort(np.concatenate(found))


class Aligner:
    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        self.sizes = [self._table(v.tokens, len) for v in (self.a, self.b)]
        # How each id is written before a comma, and at the end of its side of a group.
        self.written = [[self._table(v.tokens, None, end) for end in (",", last)] for v, last in ((self.a, "|"), (self.b, ";"))]

    @staticmethod
    def _table(tokens: dict[int, bytes], size: Callable | None, end: str = "") -> np.ndarray:
        table = np.zeros(max(tokens) + 1, np.int64 if size else object)
        for i, token in tokens.items():
            table[i] = size(token) if size else f"{i}{end}"
        return table

    def align(self, texts: list[str]) -> pa.Array:
        """Align a batch of texts; the result follows ``ALIGNED``."""
        ids_a, ids_b = self.a.encode(texts), self.b.encode(texts)
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or any(b"".join(map(v.tokens.__getitem__, ids[i])) != whole for v, ids in ((self.a, ids_a), (self.b, ids_b))):
                ids_a[i], ids_b[i] = [], []
        counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b)]
        if not counts[0].sum():
            return pa.array([{"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "links": []}] * len(texts), ALIGNED)
        a, b = (np.fromiter((i for one in ids for i in one), np.int64, n.sum()) for ids, n in zip((ids_a, ids_b), counts))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        text_ends = np.cumsum(counts[0])
        cuts = find_cuts(ends_a, ends_b, np.unique(np.append(0, text_ends)))
        cuts_b = np.searchsorted(ends_b, ends_a[cuts - 1]) + 1
        group_ends = np.searchsorted(cuts, text_ends, "right")

        own, others = np.arange(len(a)), np.arange(len(b))
        places = [own + np.append(0, cuts_b)[np.searchsorted(cuts, own, "right")], others + cuts[np.searchsorted(cuts_b, others, "right")]]
        parts = np.empty(len(a) + len(b), object)
        for ids, place, last, (inner, final) in zip((a, b), places, (cuts, cuts_b), self.written):
            parts[place] = inner[ids]
            parts[place[last - 1]] = final[ids[last - 1]]
        bounds = np.append(0, np.cumsum(counts[0] + counts[1]))
        groups = ["".join(parts[s:e])[:-1] for s, e in zip(bounds[:-1], bounds[1:])]

        # Between two neighbouring ends of either tokenizer lies exactly one overlap.
        ends = np.sort(np.concatenate([ends_a, np.delete(ends_b, cuts_b - 1)]), kind="stable")
        at_a = np.searchsorted(ends_a, ends)
        text = np.searchsorted(text_ends, at_a, "right")
        n_a, n_b = len(self.sizes[0]), len(self.sizes[1])
        pairs, times = np.unique((text * n_a + a[at_a]) * n_b + b[np.searchsorted(ends_b, ends)], return_counts=True)
        of_text, pair_a = np.divmod(pairs // n_b, n_a)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair_a, pairs % n_b, times)], ["a", "b", "times"])
        offsets = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
        columns = [*counts, np.diff(group_ends, prepend=0), np.bincount(text, minlength=len(texts))]
        return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), links)],
                                          fields=list(ALIGNED))


def align(text: Column, byte_path: str, piece_path: str) -> Column:
    """Each text's numbers of tokens, groups and links, its groups and its linked pairs of ids.

    ``groups`` is written ``a1,a2|b1;a3|b2,b3``.  Workers must be able to open both paths.
    """
    def start() -> Callable[[pa.Array], pa.Array]:
        aligner = Aligner(byte_path, piece_path)

        def each(texts: pa.Array) -> pa.Array:
            done, batch, size = [], [], 0
            for value in texts:
                batch.append(value.as_py() or "")
                size += len(batch[-1])
                if size >= _BATCH_CHARS:
                    done.append(aligner.align(batch))
                    batch, size = [], 0
            return pa.concat_arrays([*done, aligner.align(batch)])

        return each

    kind = ("struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups:string,links:array<struct<a:int,b:int,times:int>>>")
    return text_function(start, kind)(text)


def weigh_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """Replace each row's ``links`` by ``n_best`` and ``count_sum``.

    A pair counts the rows that link it.  ``count_sum`` adds this up over the row's links;
    ``n_best`` is the number of its links whose pair counts most for its A token, ties included.
    """
    spark = aligned.sparkSession
    path = new_run_root(spark, "alignment")
    aligned.withColumnRenamed(links, "_links").withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/aligned")
    rows = spark.read.parquet(f"{path}/aligned")
    each = rows.select("_row", F.inline("_links"))
    usual = F.max("rows").over(Window.partitionBy("a"))
    each.groupBy("a", "b").agg(F.count("*").alias("rows")).withColumn("best", F.col("rows") == usual).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    total = pairs.agg(F.sum("rows")).first()[0] or 0
    sums = (join_by_frequency(each, pairs, ["a", "b"], "rows", total).groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum")))
    return rows.drop("_links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
