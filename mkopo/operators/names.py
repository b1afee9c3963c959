"""One spelling for names that differ only in case and white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAME_COLUMNS = ("company", "country", "contract_type", "product_family", "baseunit_productname")
#: Types that the reports compare exactly; other spellings of them become these.
CONTRACT_TYPES = ("FINANCED", "CASH")


def same_name(value: Column) -> Column:
    """Equal for texts that are one name: lower case, with each run of white space (no-break spaces too) as one space."""
    return F.lower(F.trim(F.regexp_replace(value, r"(?U)\s+", " ")))


def standard_names(contracts: DataFrame) -> DataFrame:
    """Every stored text of the name columns, the contracts that have it and the name's standard spelling.

    That is its most frequent text, and the first in code-point order of equally frequent ones.
    """
    present = [c for c in NAME_COLUMNS if c in contracts.columns]
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in present))
    counts = contracts.select(F.inline(entries)).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("contracts"))
    name = Window.partitionBy("column_name", same_name(F.col("value"))).orderBy(F.desc("contracts"), "value")
    standard = F.first("value").over(name)
    for kind in CONTRACT_TYPES:
        standard = F.when((F.col("column_name") == "contract_type") & (same_name(F.col("value")) == kind.lower()), F.lit(kind)).otherwise(standard)
    return counts.select("column_name", "value", standard.alias("standard_name"), "contracts")


def with_standard_names(contracts: DataFrame, names: DataFrame) -> DataFrame:
    """The contracts with each name in its standard spelling; nulls stay null."""
    out = contracts
    for c in (c for c in NAME_COLUMNS if c in contracts.columns):
        spelling = names.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("standard_name").alias("_standard"))
        out = out.join(spelling, c, "left").withColumn(c, F.col("_standard")).drop("_standard")
    return out.select(contracts.columns)
