"""Groups of names that a chain of pairs links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.joins import hot_key_join, keyed_join
from tickerlens.session import scratch_path
from tickerlens.sources.sinks import materialize


def _stored(links: DataFrame) -> DataFrame:
    """``links`` as a table. A checkpoint would keep what Spark infers about the columns, which grows each round."""
    return materialize(links, scratch_path(links.sparkSession, "links"))


def _smallest_partner(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``low``, the smallest partner of u, however many partners it has."""
    lows = links.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("rows"))
    return hot_key_join(links, lows, ["u"], "rows")


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every name's larger partners to the smallest of its partners and itself."""
    both = links.union(links.select("v", "u")).toDF("u", "v")
    return _smallest_partner(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every name and its smaller partners to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    found = _smallest_partner(down)
    ends = found.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return ends.where("u <> v").distinct()


def linked_groups(pairs: DataFrame, a: str = "ticker_a", b: str = "ticker_b") -> DataFrame:
    """The smallest name that a chain of pairs links each name to: ``name, group_name, group_size``.

    Each round replaces the pairs by about as many that lead to smaller
    names, until every name is paired with the smallest of its group alone.
    The rounds grow with the logarithm of the longest chain, and each is
    stored. Pairs of a name with itself or with NULL link nothing.
    """
    links = _stored(pairs.where(f"`{a}` <> `{b}`").select(F.col(a).alias("u"), F.col(b).alias("v")).distinct())
    before = None
    while True:
        links = _stored(_link_smaller(_link_larger(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.union(links.select("v", "v").distinct()).toDF("name", "group_name")
    sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return keyed_join(members, sizes, ["group_name"]).select("name", "group_name", "group_size")
