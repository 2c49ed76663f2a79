"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is contained in a document where a window of its words occurs
there. A window is a set of overlapping word shingles, all of which must occur, so
its prefix in order of rarity is a single shingle. The documents are read twice:
first to count how often the benchmark's shingles occur, then to look up only the
rarest shingle of each window. Each place found so proposes where the window would
start; if it fits into the document, its words are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.words import letter_words
from starhouse.session import staged

DOCUMENT = ["doc_id", "text_hash"]  # rows that repeat an id with another text stay apart


def _shingle(words: Column, start: Column, size: Column, most: int) -> Column:
    """Hash of ``size`` words from ``start`` on; words past the end are null and leave the hash as it is."""
    return F.xxhash64(size, *(F.get(words, start + n) for n in range(most)))


def _document_shingles(words: Column, sizes: list[int]) -> Column:
    """A null that stands for the document, then for each size in turn one hash per word: the shingle that starts there."""
    def of_size(size: int) -> Column:
        return F.transform(words, lambda _, i: _shingle(words, i, F.lit(size), size))

    return F.concat(F.array(F.lit(None).cast("long")), *map(of_size, sizes))


def _blocks(rows: DataFrame, most: int) -> list[DataFrame]:
    """``rows`` dealt into parts of about ``most`` rows, each small enough to broadcast; at least one part."""
    n = max(1, -(-rows.count() // most))
    return [rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(n)) == i) for i in range(n)]


def benchmark_windows(benchmark: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Distinct word windows per item; an item of fewer words is one window.

    Items without an id have the id '': their words count as hit, but they are not listed.
    """
    items = benchmark.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item_id"),
        letter_words(F.col(text_column)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (items.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, window).alias("window")).distinct()
            .withColumn("length", F.size("window")))


def _read_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    broadcast_shingles: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """doc_id, text_hash, n_words, start, length, item_id: one row per document row without a start, and one per place."""
    windows = staged(benchmark_windows(benchmark, window, item_column, item_text_column), "windows")
    size = F.least("length", F.lit(shingle))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect())  # at most ``shingle`` rows
    texts = documents.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(F.col(text_column)).alias("text_hash"),
        letter_words(F.col(text_column)).alias("words"))
    # Hashes are made in a step of their own, so that the next one is compiled and copies no words.
    at = (texts.select(*DOCUMENT, "words", _document_shingles(F.col("words"), sizes).alias("hashes"))
          .select(*DOCUMENT, "words", F.posexplode_outer("hashes").alias("position", "hash")))

    members = windows.select("item_id", "window", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("length") - size), lambda i: _shingle(F.col("window"), i, size, shingle))).alias("offset", "hash"))
    counts = [at.join(F.broadcast(few), "hash").groupBy("hash").agg(F.count("*").alias("frequency"))
              for few in _blocks(staged(members.select("hash").distinct(), "shingles"), broadcast_shingles)]
    rarest = F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "hash", "offset"))
    prefixes = (members.join(reduce(DataFrame.union, counts), "hash", "left").groupBy("item_id", "window").agg(rarest.alias("rarest"))
                .where("rarest.frequency > 0").select("item_id", "window", "rarest.offset", "rarest.hash"))

    start = F.try_mod(F.col("position") - 1, F.size("words")) - F.col("offset")
    same = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    found = []
    for few in _blocks(staged(prefixes, "prefixes"), broadcast_shingles):
        # The first block also keeps the row that stands for the document.
        looked_up = at.join(F.broadcast(few), "hash", "inner" if found else "left").where(F.col("hash").isNull() | same)
        found.append(looked_up.select(*DOCUMENT, F.size("words").alias("n_words"), start.alias("start"),
                                      F.size("window").alias("length"), "item_id"))
    return staged(reduce(DataFrame.union, found), "places")


def contained_windows(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Every place in a document where a benchmark window occurs: doc_id, text_hash, start, length, item_id.

    Options, with their defaults: ``window`` (10) words, compared where the rarest of its
    shingles of ``shingle`` (5) words occurs; ``id_column``, ``text_column``, ``item_column``
    and ``item_text_column``. What is looked up is broadcast to the documents, about
    ``broadcast_shingles`` (500,000) rows at a time; a larger benchmark is matched in blocks.
    Null and empty texts have no words and match nothing; repeated document rows
    give one set of places.
    """
    return _places(_read_documents(documents, benchmark, **options))


def _places(found: DataFrame) -> DataFrame:
    return found.where("start is not null").select(*DOCUMENT, "start", "length", "item_id").distinct()


def hits_by_document(places: DataFrame) -> DataFrame:
    """Per document: words inside any occurring window, and the items these windows come from."""
    before = Window.partitionBy(*DOCUMENT).orderBy("start", "length", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    return places.withColumn("fresh", fresh).groupBy(*DOCUMENT).agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.array_remove(F.collect_set("item_id"), "")).alias("items"))


def with_contamination(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit, items (sorted ids) and contaminated."""
    found = _read_documents(documents, benchmark, **options)
    rows = found.where("start is null").select(F.struct(*DOCUMENT).alias("document"), F.col("n_words").cast("long"))
    hits = hits_by_document(_places(found)).select(F.struct(*DOCUMENT).alias("document"), "n_hit", "items")
    return rows.join(hits, "document", "left").select(
        "document.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` in which no benchmark window occurs, with all their columns."""
    places = contained_windows(documents, benchmark, **options).select(*DOCUMENT).distinct()
    same = (documents[options.get("id_column", "doc_id")].eqNullSafe(places["doc_id"])
            & (F.xxhash64(documents[options.get("text_column", "text")]) == places["text_hash"]))
    return documents.join(places, same, "left_anti")
