"""Net sales kept current while ledger operations and lines stream in.

Operations and lines arrive on two streams that are unioned into one feed.
Each micro-batch stores its own rows and updates per-product running sums. All
stored rows meet by operation once: what a line counted before the batch and
what it counts now. Where the two differ, because a corrected version, a late
operation or another line came in, the old contribution is subtracted and the
new one added, so corrections retract what they replace.

Sums are kept as (sum of non-NULL terms, count of non-NULL terms) so the
final values keep SQL semantics: NULL only when every term was NULL. The
stored parts, the sums and the batch number are committed in one row; a
replayed batch whose number is already committed is skipped, so the result is
exactly once across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens import schemas
from pricelens.operators.sales import VERSION_ORDER, _signed_terms
from pricelens.plans.storage import table_exists

TERMS = ("p_qty", "m_qty", "p_rev", "m_rev")
# Running sums leave head room below Spark's 38-digit limit so that adding
# two of them keeps all 7 decimals.
SUM_TYPE = T.DecimalType(30, 7)
LINE_COLS = ["op_id", "line_no", "product_id", "qty", "unit_net_price"]
OP_COLS = ["op_id", "op_type_id", "partner_id", "op_date", "entered_at"]

FEED = T.StructType([
    T.StructField("rec", T.StringType()),
    *[f for f in schemas.OPERATIONS.fields],
    *[f for f in schemas.OPERATION_LINES.fields if f.name != "op_id"],
])

NET_STATE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    *[f for t in TERMS for f in (T.StructField(f"{t}_sum", SUM_TYPE),
                                 T.StructField(f"{t}_n", T.LongType()))],
])
#: Operations with whether their type and partner are known.
OPS_STATE = T.StructType([*schemas.OPERATIONS.fields, T.StructField("known", T.BooleanType())])
#: ``parts`` are the folders that together hold all rows so far.
COMMITS = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("parts", T.ArrayType(T.StringType())),
    T.StructField("net", T.StringType()),
])
#: So many parts are merged into one, without the versions and repeats that no longer count.
MOST_PARTS = 16


def ledger_feed(operations: DataFrame, lines: DataFrame) -> DataFrame:
    """Union two (streaming) ledger tables into one feed of tagged records."""
    ops = operations.select(F.lit("op").alias("rec"), *OP_COLS,
                            *[F.lit(None).cast(f.dataType).alias(f.name)
                              for f in schemas.OPERATION_LINES.fields if f.name != "op_id"])
    ln = lines.select(F.lit("line").alias("rec"), "op_id",
                      *[F.lit(None).cast(f.dataType).alias(f.name)
                        for f in schemas.OPERATIONS.fields if f.name != "op_id"],
                      "line_no", "product_id", "qty", "unit_net_price")
    return ops.unionByName(ln)


class NetSalesState:
    """Stored state of the streaming net sales at ``root``."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame,
                 operation_types: DataFrame, partners: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.products = products.select("product_id", "sku", "name")
        self.op_types = operation_types.select("op_type_id")
        self.partners = partners.select("partner_id")

    def _last(self):
        path = f"{self.root}/_commits"
        if not table_exists(self.spark, path):
            return None
        rows = (self.spark.read.schema(COMMITS).parquet(path)
                .orderBy(F.col("batch").desc()).limit(1).collect())
        return rows[0] if rows else None

    def _read(self, schema: T.StructType, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _store_batch(self, batch: DataFrame, part: str) -> None:
        """Store the batch's own rows, operations marked as known or not."""
        batch = batch.persist()
        types, partners = (ids.distinct().withColumn(name, F.lit(True))
                           for ids, name in ((self.op_types, "_type"), (self.partners, "_partner")))
        ops = (batch.where(F.col("rec") == "op").select(*OP_COLS)
               .join(types, "op_type_id", "left").join(partners, "partner_id", "left"))
        known = F.col("_type").isNotNull() & F.col("_partner").isNotNull()
        ops.select(*OP_COLS, known.alias("known")).write.parquet(f"{part}/ops")
        batch.where(F.col("rec") == "line").select(*LINE_COLS).write.parquet(f"{part}/lines")
        batch.unpersist()

    def _versions(self, old: list[str], new: list[str]) -> tuple[DataFrame, DataFrame]:
        """Each operation and each line as it ``was`` in the old parts and as it is ``now``."""
        def both(name: str, schema: T.StructType) -> DataFrame:
            tables = [self._read(schema, *[f"{part}/{name}" for part in parts]).withColumn("old", F.lit(is_old))
                      for parts, is_old in ((old, True), (new, False))]
            return tables[0].unionByName(tables[1])

        version = F.struct(*VERSION_ORDER, "known")
        line = F.struct("product_id", "qty", "unit_net_price")
        ops = both("ops", OPS_STATE).groupBy("op_id").agg(
            F.max(F.when(F.col("old"), version)).alias("was"), F.max(version).alias("now"))
        lines = both("lines", schemas.OPERATION_LINES).repartition("op_id").groupBy("op_id", "line_no").agg(
            F.min(F.when(F.col("old"), line)).alias("was"), F.min(line).alias("now"))
        return ops, lines

    def _changes(self, ops: DataFrame, lines: DataFrame) -> DataFrame:
        """What the running sums gain per product."""
        pairs = lines.withColumnsRenamed({"was": "line_was", "now": "line_now"}).join(ops, "op_id").where(
            ~(F.col("line_was").eqNullSafe(F.col("line_now")) & F.col("was").eqNullSafe(F.col("now"))))
        sides = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(line).alias("line"), F.col(op).alias("op"))
                          for sign, line, op in ((-1, "line_was", "was"), (1, "line_now", "now"))])
        facts = (pairs.select(F.explode(sides).alias("side")).where("side.line is not null and side.op.known")
                 .select("side.sign", "side.line.*", "side.op.op_type_id"))
        terms = _signed_terms()
        sums = [F.sum("sign").alias("rows")]
        for name in TERMS:
            gain = F.when(F.col("sign") > 0, terms[name]).otherwise(-terms[name])
            sums += [F.coalesce(F.sum(gain), F.lit(0)).cast(SUM_TYPE).alias(f"{name}_sum"),
                     F.coalesce(F.sum(F.when(terms[name].isNotNull(), F.col("sign"))), F.lit(0)).alias(f"{name}_n")]
        # A product listed twice counts twice, as in a join of the facts themselves.
        return (facts.groupBy("product_id").agg(*sums).join(self.products.select("product_id"), "product_id")
                .groupBy("product_id").agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in NET_STATE.fields[1:]]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last = self._last()
        if last is not None and last["batch"] >= batch_id:
            return
        old = list(last["parts"]) if last else []
        tag = f"{batch_id:08d}-{uuid.uuid4().hex}"
        part, net = f"{self.root}/rows-{tag}", f"{self.root}/net-{tag}"
        self._store_batch(batch, part)
        ops, lines = self._versions(old, [part])
        self._add(self._net(last), self._changes(ops, lines)).write.parquet(net)
        parts = [*old, part]
        if len(parts) > MOST_PARTS:
            parts = [f"{self.root}/merged-{tag}"]
            ops.select("op_id", "now.*").write.parquet(f"{parts[0]}/ops")
            lines.select("op_id", "line_no", "now.*").write.parquet(f"{parts[0]}/lines")
        row = self.spark.createDataFrame([(int(batch_id), parts, net)], COMMITS)
        row.write.mode("append").parquet(f"{self.root}/_commits")

    def _net(self, last) -> DataFrame:
        return self._read(NET_STATE, *([last["net"]] if last else []))

    @staticmethod
    def _add(net: DataFrame, delta: DataFrame) -> DataFrame:
        d = delta.select("product_id", *[F.col(c).alias(f"d_{c}") for c in delta.columns
                                         if c != "product_id"])
        joined = net.join(d, "product_id", "full")
        cols = [F.col("product_id")]
        for c in [f.name for f in NET_STATE.fields if f.name != "product_id"]:
            kind = NET_STATE[c].dataType
            a = F.coalesce(F.col(c), F.lit(0).cast(kind)).cast(kind)
            b = F.coalesce(F.col(f"d_{c}"), F.lit(0).cast(kind)).cast(kind)
            cols.append((a + b).cast(kind).alias(c))
        return joined.select(*cols)

    def net_sales(self) -> DataFrame:
        """Current net sales per product, with SKU and name."""
        net = self._net(self._last())
        value = {t: F.when(F.col(f"{t}_n") > 0, F.col(f"{t}_sum")) for t in TERMS}
        out = net.where(F.col("rows") > 0).select(
            "product_id",
            (value["p_qty"] - value["m_qty"]).cast(T.DecimalType(38, 3)).alias("net_qty"),
            (value["p_rev"] - value["m_rev"]).cast(T.DecimalType(38, 7)).alias("net_revenue"))
        return out.join(self.products, "product_id").select(
            "product_id", "sku", "name", "net_qty", "net_revenue")


def start_net_sales(feed: DataFrame, state: NetSalesState, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    writer = (feed.writeStream.queryName("net_sales").option("checkpointLocation", checkpoint)
              .foreachBatch(state.apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

