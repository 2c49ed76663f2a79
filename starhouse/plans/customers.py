"""What customers buy one after another, and who is likely to order again."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import date_literal
from starhouse.functions.numeric import ratio
from starhouse.operators.joins import lookup_join
from starhouse.session import staged


def lines_of_known_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated sales lines whose customer is in silver."""
    known = customers.select(F.col("cst_id").alias("_known")).distinct()
    return lookup_join(sales.where("sls_order_dt IS NOT NULL"), known, "sls_cust_id", "_known", "inner",
                       spread_by=["sls_ord_num", "sls_prd_key"]).drop("_known")


_DAY_BITS = 32


def _continued(sequences: list[tuple[str, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, for each of ``sequences`` (sorted) and each item, the customers of a batch who buy the item after following the sequence.

    A moment is a customer's place in the batch above ``_DAY_BITS`` and a day below, so one
    sorted array per item finds the next purchase of all customers at once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            purchases = batch.column("purchases")
            place = np.arange(batch.num_rows, dtype=np.int64) << _DAY_BITS
            never = place + (1 << _DAY_BITS) - 1
            item, day = purchases.flatten().flatten()
            moments = np.repeat(place, purchases.value_lengths().to_numpy()) + day.cast("int32").to_numpy() + (1 << (_DAY_BITS - 1))
            names = item.dictionary_encode()
            codes, names = names.indices.to_numpy(), names.dictionary.to_pylist()
            # The ends stand for no purchase before and none after.
            bought = {name: np.concatenate([[-1], moments[codes == i], [np.iinfo(np.int64).max]]) for i, name in enumerate(names)}
            last = np.stack([np.where((at := found[np.searchsorted(found, never) - 1]) > place, at, 0) for found in bought.values()])
            since = [place]  # the earliest end of every beginning of the sequence at hand
            before: tuple[str, ...] = ()
            for number, sequence in enumerate(sequences):
                shared = next((i for i, (a, b) in enumerate(zip(before, sequence)) if a != b), min(len(before), len(sequence)))
                del since[shared + 1:]
                for name in sequence[shared:]:
                    found = bought.get(name)
                    since.append(never if found is None else np.minimum(found[np.searchsorted(found, since[-1], side="right")], never))
                before = sequence
                yield pa.RecordBatch.from_pydict({
                    "number": np.full(len(names), number, dtype=np.int64), "item": names, "customers": np.count_nonzero(last > since[-1], axis=1)})
    return count


def purchase_sequences(sales: DataFrame, customers: DataFrame, products: DataFrame, min_share: int = 20) -> DataFrame:
    """Sequences of subcategories that at least ``min_share`` percent of the buying customers bought, each on a later day.

    A product counts for every subcategory it has. Frequent sequences are grown item by
    item: a customer follows one from its earliest possible end, so whatever was bought after that
    day continues it. Only counts per sequence and item leave the tasks, and only frequent sequences reach the driver.
    """
    groups = products.select(F.col("prd_key").alias("_product"), "cat_id").where("cat_id IS NOT NULL").distinct()
    bought = lookup_join(
        lines_of_known_customers(sales, customers), groups, "sls_prd_key", "_product", "inner", spread_by=["sls_ord_num", "sls_cust_id"],
        counted_on=sales)
    days = bought.select("sls_cust_id", F.col("cat_id").alias("item"), F.col("sls_order_dt").alias("day")).distinct()
    histories = staged(
        days.groupBy("sls_cust_id").agg(F.array_sort(F.collect_list(F.struct("item", "day"))).alias("purchases")).select("purchases"),
        "purchase-histories")
    n_customers = histories.count()
    found, sequences = [], [()] if n_customers else []
    while sequences:
        counts = histories.mapInArrow(_continued(sequences), "number bigint, item string, customers bigint").groupBy("number", "item").agg(
            F.sum("customers").alias("customers"))
        enough = (F.col("customers") > 0) & (F.col("customers") * 100 >= min_share * n_customers)
        frequent = sorted((*sequences[r.number], r.item, r.customers) for r in counts.where(enough).collect())
        sequences = [tuple(items) for *items, _ in frequent]
        found += [(sequence, row[-1]) for sequence, row in zip(sequences, frequent)]
    return sales.sparkSession.createDataFrame(found, "sequence array<string>, customers bigint").select(
        F.array_join("sequence", " > ").alias("sequence"), F.size("sequence").alias("sequence_length"),
        "customers", ratio(F.col("customers") * 100, F.lit(n_customers)).alias("share_pct"),
    ).orderBy(F.col("customers").desc(), "sequence")


FEATURES = ["log_orders", "log_recent_orders", "log_days_since", "log_days_known", "log_gap"]


def _orders_before(lines: DataFrame, at: Column, months: int) -> DataFrame:
    """Per customer with a line before the date ``at``: what is known then, and whether a line follows within ``months``."""
    before, day, a_year_ago = F.col("sls_order_dt") < at, F.col("sls_order_dt"), F.add_months(at, -12)
    # One row per customer and order first: distinct orders are then plain counts, and no line is repeated for them.
    orders = lines.where(day < F.add_months(at, months)).groupBy(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num").agg(
        F.min(F.when(before, day)).alias("first"), F.max(F.when(before, day)).alias("last"), F.bool_or(~before).alias("again"))
    numbered = F.col("sls_ord_num").isNotNull()
    known = orders.groupBy("customer_id").agg(
        F.count_if(numbered & F.col("last").isNotNull()).alias("total_orders"), F.count_if(numbered & (F.col("last") >= a_year_ago)).alias("recent_orders"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"),
        F.bool_or("again").alias("ordered_again")).where("last_order_date IS NOT NULL")
    since, since_first = F.date_diff(at, "last_order_date"), F.date_diff(at, "first_order_date")
    return known.withColumns({
        "log_orders": F.log1p("total_orders"), "log_recent_orders": F.log1p("recent_orders"), "log_days_since": F.log1p(since),
        "log_days_known": F.log1p(since_first), "log_gap": F.log1p(since_first / F.col("total_orders"))})


def train_repurchase(lines: DataFrame, path: str, cutoff: date, months: int = 6) -> PipelineModel | None:
    """A model of who orders within ``months`` after a day, learned from who did in the ``months`` before ``cutoff``.

    It is saved at ``path``, so later customers can be scored without training. None where the earlier months hold no two outcomes to learn from.
    """
    past = staged(_orders_before(lines.where(F.col("sls_order_dt") < date_literal(cutoff)), F.add_months(date_literal(cutoff), -months), months).withColumn(
        "label", F.col("ordered_again").cast("double")), "repurchase-past")
    if past.select("label").distinct().count() < 2:
        return None
    Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=1e-4, maxIter=100)]).fit(past).write().overwrite().save(path)
    return PipelineModel.load(path)


def score_repurchase(lines: DataFrame, model: PipelineModel | None, cutoff: date, months: int = 6) -> DataFrame:
    """Per customer with orders before ``cutoff``: the chance of another within ``months``, and whether there was one.

    Without a model everyone gets one half.
    """
    known = _orders_before(lines, date_literal(cutoff), months)
    scored = known.withColumn("score", F.lit(0.5)) if model is None else model.transform(known).withColumn(
        "score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("customer_id", "total_orders", "last_order_date", "score", "ordered_again")
