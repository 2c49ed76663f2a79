"""Quality rules: word statistics and compression bands.

Text that repeats itself compresses far below ordinary prose; random strings
and encoded data hardly compress. How far a text compresses depends on its
length, so each length has limits of its own. Chunks are judged as well, because
a repetitive or encoded passage can hide in an otherwise ordinary text; shorter
texts are cut into smaller chunks, so that such a passage fills some of them.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From so many bytes on: least and greatest compressed share of a whole text.
# Under 256 bytes the format's own overhead outweighs the content.
BANDS = ((0, 0.0, float("inf")), (256, 0.22, 0.95), (1000, 0.30, 0.75), (10_000, 0.25, 0.70))
# From so many bytes on: bytes of a chunk, least and greatest compressed share of one.
CHUNKS = ((256, 256, 0.30, 0.88), (2048, 1024, 0.25, 0.72), (8192, 4096, 0.22, 0.72))
BAD_CHUNK_SHARE = 0.25

SIGNALS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, ratio double, bad_chunks long")


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, total = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + size - max(covered, i)
            covered = i + size
    return total


def compressed_share(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(compressor.compress(data)) / len(data) if data else 1.0


def judged_chunks(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[int, int]:
    """How many chunks a text has, and how many of them are outside their limits.

    All chunks of a text are equally long, so the last one overlaps the one before
    it where the length is no multiple. Texts too short for CHUNKS have none.
    """
    for shortest, size, least, most in reversed(CHUNKS):
        if len(data) >= shortest:
            starts = [*range(0, len(data) - size, size), len(data) - size]
            return len(starts), sum(not least <= compressed_share(data[i:i + size], compressor) <= most for i in starts)
    return 0, 0


def text_signals(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of SIGNALS for one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    repeats = repeated_window_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    ratio = compressed_share(data, compressor)
    _, least, most = next(b for b in reversed(BANDS) if len(data) >= b[0])
    chunks, bad = judged_chunks(data, compressor)
    kept = not failed and least <= ratio <= most and bad <= BAD_CHUNK_SHARE * chunks
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeats, failed, kept, ratio, bad)


def _signals(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    columns = list(zip(*(text_signals(t.as_py() or "", compressor) for t in texts), strict=True)) or [()] * 9
    kinds = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.float64(), pa.int64()]
    names = [field.split()[0] for field in SIGNALS.split(", ")]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def quality_signals(text: Column) -> Column:
    """Word statistics, compressed share and verdict of each whole text, a struct of SIGNALS.

    Null counts as an empty text, which has no words and is rejected. Each row is
    judged alone, so repeated rows get the same verdict.
    """
    return F.arrow_udf(_signals, SIGNALS)(text)


def keep_good_text(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text passes every rule, with all their columns."""
    return documents.where(quality_signals(F.col(text_column))["kept"])
