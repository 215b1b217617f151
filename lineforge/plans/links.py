"""Integer pairs read as links from one id to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators import graphs
from lineforge.operators.scratch import materialize
from lineforge.plans.records import valid_pairs_undeduplicated
from lineforge.sources.landing import LandingZone


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct links of the pairs folder: a, b."""
    pairs = valid_pairs_undeduplicated(LandingZone(spark, tables_dir), "k1", "k2")
    return materialize(pairs.select(F.col("k1").alias("a"), F.col("k2").alias("b")).distinct(), "links")


def linked_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that hang together, directly or through others: id, group_id (the least id), size."""
    return graphs.linked_groups(_links(spark, tables_dir))


def link_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each id is linked to from ids that rank high themselves: id, rank; ranks sum to 1."""
    return graphs.link_ranks(_links(spark, tables_dir))
