"""Removal of long passages that occur more than once in a corpus, exact to the byte.

Equal passages must meet in one task. The least hash among the short grams of a
passage depends on its bytes alone, so it is the key under which all its copies
meet. Neighbouring passages mostly share it and travel as one segment. Only
segments whose key occurs again are looked at. Equal segments are counted as one,
and the suffix array of each shard of keys shows which passages of the rest repeat.

A key may gather more different text than a shard holds, as in thousands of near
copies. Its segments are cut anew by the least hash of longer grams, until the
gram is the whole passage and a key has one text only. So every passage is found
by comparing bytes, whatever the number of its copies, and no task gets a group whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.suffix_array import repeated_starts
from starhouse.operators.joins import skew_safe_join, with_salts
from starhouse.session import staged, temporary_tables

SCAN_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
LONGEST_RUN = 512  # starts of one segment where the gram is the whole passage, so that endless repetition stays small
HOT_ROWS = 200_000
BASE = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = (_powers(b, SCAN_BYTES + (1 << 16)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * UP[:len(data)])))
    hashes = (total[size:] - total[:-size]) * DOWN[:len(data) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima to both sides of block borders."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def gram_sizes(length: int) -> list[int]:
    """Bytes of the grams whose hashes make the keys, for each time a key is cut anew."""
    return sorted({max(1, length // 4), max(1, length * 3 // 4), length})


def segments_of(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of passage starts with one shard key, over texts laid end to end.

    Returns each run's text, first start and end (exclusive, both in its text), key,
    and how often the gram of least hash occurs in it (2 for more than once).
    """
    width, found = length - gram + 1, []
    last_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])  # exclusive
    for at in range(int(offsets[0]), int(offsets[-1]) - length + 1, SCAN_BYTES):
        grams = run_hashes(data[at:min(at + SCAN_BYTES + length - 1, int(offsets[-1]))].astype(np.uint64), gram)
        keys = sliding_minimum(grams, width)
        stop = at + len(keys)
        cuts = np.concatenate(([at, stop], np.flatnonzero(keys[1:] != keys[:-1]) + 1 + at,
                               offsets[(offsets > at) & (offsets < stop)],
                               last_starts[(last_starts > at) & (last_starts < stop)]))
        if width == 1:
            cuts = np.append(cuts, np.arange(at, stop, LONGEST_RUN))
        cuts = np.unique(cuts)
        begin, end = cuts[:-1], cuts[1:]
        text = np.searchsorted(offsets, begin, side="right") - 1
        whole = begin < last_starts[text]
        begin, end, text = begin[whole], end[whole], text[whole]
        key = keys[begin - at]
        times = [min(2, np.count_nonzero(grams[a:b] == k)) for a, b, k in
                 zip((begin - at).tolist(), (end - at + width - 1).tolist(), key, strict=True)]
        found.append((text, begin - offsets[text], end - offsets[text], key.view(np.int64), np.array(times, np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 5


def equal_passages(data: np.ndarray, at: np.ndarray, alike: np.ndarray, length: int) -> np.ndarray:
    """Which of the passages at ``at`` equal the one before them, where ``alike`` says that they may."""
    same, windows = alike.copy(), np.lib.stride_tricks.sliding_window_view(data, length) if alike.any() else None
    maybe = np.flatnonzero(alike)
    for i in range(0, len(maybe), 4096):
        part = maybe[i:i + 4096]
        same[part] = (windows[at[part]] == windows[at[part - 1]]).all(axis=1)
    return same


def _scan(length: int, gram: int):
    """Segments of texts. Where the gram is the whole passage, equal passages of a text are one row, and ``more`` has their other starts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null(b"").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            text, start, stop, key, times = segments_of(data, offsets, length, gram)
            more = []
            if gram == length and len(text):
                order = np.lexsort((start, key, text))
                text, start, stop, key, times = (x[order] for x in (text, start, stop, key, times))
                single, alike = stop - start == 1, np.zeros(len(text), bool)
                alike[1:] = (text[1:] == text[:-1]) & (key[1:] == key[:-1]) & single[1:] & single[:-1]
                same = equal_passages(data, offsets[text] + start, alike, length)
                first, others = np.flatnonzero(~same), np.concatenate(([0], np.cumsum(same)))
                more = [pa.ListArray.from_arrays(np.append(others[first], others[-1]).astype(np.int32), start[same].astype(np.int32))]
                times = np.add.reduceat(times, first)
                text, start, stop, key = (x[first] for x in (text, start, stop, key))
            elif gram == length:
                more = [pa.array([], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                 pa.array(key), pa.array(times), *more],
                ["document", "start", "stop", "key", "times", "more"][:5 + len(more)])
    return scan


def _shard(length: int):
    """Repeated passages of whole shards. Rows come sorted by key; a shard holds all rows of its keys."""
    def repeats(digests: list, texts: list[bytes]) -> pa.RecordBatch:
        own = repeated_starts(np.frombuffer(b"\xff".join(texts), np.uint8), length)
        out, at = ([], [], []), 0
        for digest, text in zip(digests, texts, strict=True):
            # Only starts with a whole passage before the end of their text count.
            starts = own[at:at + len(text) - length + 1].astype(np.int8)
            edges = np.flatnonzero(np.diff(starts, prepend=0, append=0))
            for values, more in zip(out, ([digest] * (len(edges) // 2), edges[::2].tolist(), edges[1::2].tolist()), strict=True):
                values.extend(more)
            at += len(text) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())], ["digest", "low", "high"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, texts, held, last = [], [], 0, None
        for batch in batches:
            for key, digest, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= SHARD_BYTES // 2 and key != last:  # a key holds as much again at most
                    yield repeats(digests, texts)
                    digests, texts, held = [], [], 0
                digests.append(digest)
                texts.append(text)
                held, last = held + len(text), key
        if texts:
            yield repeats(digests, texts)
    return search


def repeated_spans(texts: DataFrame, length: int, cut_before: int = 0) -> DataFrame:
    """Byte spans covered by repeated passages: document, spans (start and stop, may overlap).

    ``texts`` has document (any type) and body (binary). ``cut_before`` counts how
    often these texts have been cut by shorter grams.
    """
    grams = gram_sizes(length)
    more = ["more"] if grams[cut_before] == length else []
    document = texts.schema["document"].dataType.simpleString()
    columns = f"document {document}, start int, stop int, key long, times long" + ", more array<int>" * len(more)
    with temporary_tables(texts.sparkSession) as written:
        segments = written(texts.select("document", "body").mapInArrow(_scan(length, grams[cut_before]), columns), "segments")
        again = written(segments.groupBy(F.col("key").alias("again")).agg(
            F.sum("times").alias("n"), F.count("*").alias("_rows")).where("n > 1").drop("n"), "keys")
        hot = with_salts(again.withColumnRenamed("again", "_heavy"), HOT_ROWS)
        wanted = (
            skew_safe_join(segments.drop("times"), again.drop("_rows"), "key", "again", "inner", spread_by=["document", "start"], heavy=hot)
            .groupBy("document").agg(F.collect_set(F.struct("start", "stop", "key", *more)).alias("segments")))
        cut = staged(
            texts.join(wanted, "document").select("document", "body", F.explode("segments").alias("s"))
            .select("document", "s.start", "s.key", *(f"s.{c}" for c in more),
                    F.expr(f"substring(body, int(s.start + 1), int(s.stop - s.start + {length - 1}))").alias("text"))
            .withColumn("digest", F.md5("text")), "cut")

        own = F.size("more") + 1 if more else F.lit(1)
        distinct = written(cut.groupBy("key", "digest").agg(F.max("text").alias("text"), F.sum(own).alias("n")), "distinct")
        fitting, found = distinct.select("key", "digest", "text"), []
        if cut_before + 1 < len(grams):
            size = distinct.groupBy(F.col("key").alias("large")).agg(F.sum(F.length("text")).alias("n_bytes"))
            large = written(size.where(F.col("n_bytes") > SHARD_BYTES // 2).select("large"), "large-keys")
            if not large.isEmpty():
                sized = skew_safe_join(fitting, large, "key", "large", "left", HOT_ROWS, spread_by=["digest"])
                fitting = sized.where("large IS NULL").drop("large")
                deeper = repeated_spans(
                    sized.where("large IS NOT NULL").select(F.col("digest").alias("document"), F.col("text").alias("body")), length, cut_before + 1)
                merged = F.arrow_udf(_merged, "array<struct<start: long, stop: long>>")("spans")
                found.append(deeper.select(F.col("document").alias("digest"), F.explode(merged).alias("s")).select(
                    "digest", F.col("s.start").alias("low"), (F.col("s.stop") - length + 1).alias("high")))
        found.append(fitting.repartition("key").sortWithinPartitions("key").mapInArrow(_shard(length), "digest string, low long, high long"))
        found.append(distinct.where("n > 1").select(
            "digest", F.lit(0).cast("long").alias("low"), (F.length("text") - length + 1).cast("long").alias("high")))
        # Written once: the join below reads it in several branches.
        runs = staged(reduce(DataFrame.union, found).groupBy(F.col("digest").alias("same"))
                      .agg(F.collect_set(F.struct("low", "high")).alias("found")), "runs")

    def spans(start: Column) -> Column:
        return F.transform("found", lambda f: F.struct(
            (start + f["low"]).alias("start"), (start + f["high"] + length - 1).alias("stop")))

    everywhere = F.flatten(F.transform(F.concat(F.array("start"), "more"), spans)) if more else spans(F.col("start"))
    return (skew_safe_join(cut.select("document", "start", "digest", *more), runs, "digest", "same", "inner", HOT_ROWS, spread_by=["document", "start"])
            .select("document", everywhere.alias("spans"))
            .groupBy("document").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _merged(spans: pa.Array) -> pa.Array:
    """The same bytes in as few spans as possible."""
    out = []
    for own in spans.to_pylist():
        merged = []
        for start, stop in sorted((s["start"], s["stop"]) for s in own):
            if merged and start <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], stop)
            else:
                merged.append({"start": start, "stop": stop})
        out.append(merged)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))


def _cut_out(bodies: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, the number of bytes taken out, and in how many runs."""
    kept, removed, runs = [], [], []
    for body, own in zip(bodies, spans, strict=True):
        data, parts, at, n = body.as_py(), [], 0, 0
        for start, stop in sorted((s["start"], s["stop"]) for s in own.as_py() or ()):
            if start > at or not n:
                parts.append(data[at:start])
                n += 1
            at = max(at, stop)
        parts.append(data[at:])
        kept.append(b"".join(parts))
        removed.append(len(data) - len(kept[-1]))
        runs.append(n)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])


def _kept_text(bodies: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans; characters cut in half go as well."""
    return pa.array([k.as_py().decode(errors="ignore") for k in _cut_out(bodies, spans).field("kept")], pa.string())


def _cut_rows(documents: DataFrame, length: int, id_column: str, text_column: str, cut: Callable, result: str) -> DataFrame:
    """``row``, a whole row of ``documents``, and ``repeats``, what ``cut`` makes of its text and the repeated spans."""
    # Rows that repeat an id with another text stay apart.
    document = F.struct(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")).alias("document")
    spans = repeated_spans(documents.select(document, F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("body")), length)
    rows = documents.select(F.struct("*").alias("row"), document).join(spans, "document", "left")
    return rows.select("row", F.arrow_udf(cut, result)(F.coalesce(F.col("row")[text_column].cast("binary"), F.lit(b"")), F.col("spans")).alias("repeats"))


def remove_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with a struct ``repeats``: kept (binary), n_removed and n_spans.

    Every byte covered by ``length`` bytes that also start anywhere else, in the same
    text or another, is taken out; texts are judged as they came in, so all copies
    of a passage go. Null and empty texts keep nothing; repeated rows are copies of
    each other; null ids are fine. A column named ``repeats`` is replaced.
    """
    others = [F.col("row")[c].alias(c) for c in documents.columns if c != "repeats"]
    result = "kept binary, n_removed long, n_spans long"
    return _cut_rows(documents, length, id_column, text_column, _cut_out, result).select(*others, "repeats")


def without_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut out of the text; characters cut in half go as well."""
    return _cut_rows(documents, length, id_column, text_column, _kept_text, "string").select(
        *((F.col("repeats") if c == text_column else F.col("row")[c]).alias(c) for c in documents.columns))
