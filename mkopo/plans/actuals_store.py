"""A stored table of monthly actuals, merged with late payment deliveries by key.

The table holds one row per (contract_id, month) of contracts with a company. A
delivery is summed per key and merged: existing keys get the delivery's sums
added and re-rounded, new keys are inserted and other rows stay as they are.

Each month has files of its own, and a merge writes new ones for the months in the
delivery only. An index of the months' folders is committed whole through a
TableStore, tagged with the ids of the deliveries it contains, so readers see a
merge in full or not at all, and a delivery is applied at most once even when a
merge is repeated after a stop.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.functions import as_double, round_cents
from mkopo.operators.cleaning import prepare_payments
from mkopo.operators.ledger import monthly_receipts
from mkopo.sources.store import TableStore

MONTHS = "monthly_actuals_months"
DELIVERY = "monthly_actuals_delivery"
_ROWS = "contract_id long, company string, month date, total_paid_raw decimal(38,6)"


class ActualsStore:
    def __init__(self, spark: SparkSession, root: str, contracts: DataFrame):
        """contracts: prepared (deduplicated) contracts, for the owning company."""
        self.spark = spark
        self.store = TableStore(spark, root)
        self.owners = contracts.filter(F.col("company").isNotNull()).select("contract_id", "company")

    def applied(self) -> list[str]:
        tag = self.store.tag(MONTHS)
        return [] if tag is None else json.loads(tag)

    def months(self) -> dict[str, str]:
        """The folder with the current files of each month."""
        return {r["month"]: r["folder"] for r in self.store.read(MONTHS).collect()} if self.applied() else {}

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(_ROWS).parquet(*folders) if folders else self.spark.createDataFrame([], _ROWS)

    def _delivery_sums(self, payments_raw: DataFrame) -> DataFrame:
        receipts = monthly_receipts(prepare_payments(payments_raw))
        return receipts.join(self.owners, "contract_id").select(
            "contract_id", "company", "month", F.col("received_raw").cast("decimal(38,6)").alias("total_paid_raw")
        )

    def _merged(self, held: DataFrame | None, delivery: DataFrame, months: int) -> DataFrame:
        """The rows of a delivery added to those held of its months, dealt out by month.

        A month's rows go to a few tasks, each with all rows of its keys, so one shuffle serves
        both the sums and the files. A delivery alone has one row per key already.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64("contract_id"), F.lit(max(1, 2 * tasks // max(1, months))))
        rows = (delivery if held is None else held.unionByName(delivery)).withColumn("_part", part).repartition("month", "_part")
        if held is not None:
            total = F.sum("total_paid_raw").cast("decimal(38,6)")
            rows = rows.groupBy("contract_id", "month", "_part").agg(F.max("company").alias("company"), total.alias("total_paid_raw"))
        return rows.drop("_part")

    def merge(self, payments_raw: DataFrame, delivery_id: str) -> bool:
        """Merge one delivery of payment rows; False when it was merged before."""
        done = self.applied()
        if delivery_id in done:
            return False
        self.store.write(DELIVERY, self._delivery_sums(payments_raw), tag=delivery_id)
        delivery = self.store.read(DELIVERY)
        touched = [str(r["month"]) for r in delivery.select("month").distinct().collect()]
        months = self.months()
        held = [months[m] for m in touched if m in months]
        merged = self._merged(self._rows(held) if held else None, delivery, len(touched))
        folder = f"{self.store.root}/monthly_actuals/{uuid.uuid4().hex}"
        merged.withColumn("in_month", F.col("month")).write.partitionBy("in_month").parquet(folder)
        months |= {m: f"{folder}/in_month={m}" for m in touched}
        index = self.spark.createDataFrame(sorted(months.items()), "month string, folder string")
        self.store.write(MONTHS, index, tag=json.dumps(done + [delivery_id]))
        return True

    def read(self) -> DataFrame:
        """The stored table in the monthly actuals report layout."""
        return self._rows(list(self.months().values())).select(
            "contract_id",
            "company",
            "month",
            as_double("total_paid_raw").alias("total_paid_raw"),
            as_double(round_cents("total_paid_raw")).alias("total_paid"),
        )
