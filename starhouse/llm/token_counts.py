"""Token counts by byte-pair merging that never looks up an identifier.

A word starts as a linked list of symbols. A heap gives the adjacent pair of
lowest merge rank, again and again; each merge shortens the list by one, so the
count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.tokens import KEPT_WORDS, spelled_word


class WordCounts(dict):
    """White-space delimited word (UTF-8) -> its number of tokens."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {tuple(pair): i for i, pair in enumerate(pairs)}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")

    def merged_length(self, piece: str) -> int:
        """Number of tokens of one piece in the vocabulary's spelling."""
        symbols = [*piece[:-1], piece[-1] + self.word_end]
        last, rank = len(symbols), self.rank
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        heap = [(rank[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in rank]
        heapq.heapify(heap)
        count = last
        while heap:
            order, i = heapq.heappop(heap)
            j = after[i]
            if j == last or symbols[i] is None or rank.get((symbols[i], symbols[j])) != order:
                continue  # a neighbour has been merged since
            symbols[i] += symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            count -= 1
            if k < last:
                before[k] = i
                if (order := rank.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (order, i))
            h = before[i]
            if h >= 0 and (order := rank.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (order, h))
        return count

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if (spelled := spelled_word(word)) is not None:
            found = self.merged_length(spelled)
        elif word[-1:] in (b".", b",") and spelled_word(word[:-1]) is not None:
            found = self[word[:-1]] + self.merged_length(word[-1:].decode())
        else:
            text = word.decode()
            found = len(self.special.findall(text)) + sum(
                self.merged_length(piece)
                for part in self.special.split(text) if part
                for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)))
        self[word] = found
        return found


@lru_cache(maxsize=2)
def word_counts(tokenizer_file: str) -> WordCounts:
    """The worker's dictionary for a vocabulary file, kept from task to task."""
    return WordCounts(tokenizer_file)


def with_token_count(
    documents: DataFrame, tokenizer_file: str, text_column: str = "text", count_column: str = "n_tokens"
) -> DataFrame:
    """``documents`` with each whole text's token count; a null or empty text has 0 tokens.

    Rows are independent: repeated rows repeat their count. An existing column of
    the name ``count_column`` is replaced.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        of_word = word_counts(tokenizer_file).__getitem__
        return pa.array([sum(map(of_word, (t.as_py() or b"").split())) for t in texts], pa.int64())

    return documents.withColumn(count_column, count(F.col(text_column).cast("binary")))
