"""Recommend schemes by what holders of the same schemes also hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.quality import check_transactions
from fundscope.operators.relational import spread


def likenesses(held: DataFrame, neighbours: int) -> DataFrame:
    """Each scheme's most similar others: investors who hold both, over the geometric mean of the two schemes' holders.

    An investor with n schemes adds n(n - 1) pairs, which are summed up before they
    are shuffled; n is limited by the number of schemes on sale.
    """
    together = held.groupBy("investor_id").agg(F.collect_list("amfi_code").alias("codes"))
    pairs = together.select(F.explode("codes").alias("a"), "codes").select("a", F.explode("codes").alias("b"))
    both = pairs.groupBy("a", "b").agg(F.count("*").alias("both"))
    # A scheme paired with itself counts its holders.
    holders = both.where("a = b").select(F.col("a").alias("code"), F.col("both").alias("holders"))
    scored = (
        both.where("a != b")
        .join(holders.withColumnsRenamed({"code": "a", "holders": "of_a"}), "a")
        .join(holders.withColumnsRenamed({"code": "b", "holders": "of_b"}), "b")
        .select("a", "b", F.round(F.col("both") / F.sqrt(F.col("of_a") * F.col("of_b")), 9).alias("likeness"))
    )
    nearest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("likeness"), "b"))
    return scored.withColumn("place", nearest).where(F.col("place") <= neighbours).drop("place")


def recommendations(txn: DataFrame, master: DataFrame, best: int = 3, neighbours: int = 10) -> DataFrame:
    """Up to ``best`` schemes for each investor, none of them held, by the summed likeness to the schemes held.

    An investor holds a scheme of the master after a clean SIP or lump sum, whatever
    was redeemed later. Likeness and score are compared to nine decimals.
    """
    bought = check_transactions(txn).where("is_clean and transaction_type in ('SIP', 'Lumpsum')")
    held = bought.select("investor_id", "amfi_code").distinct().join(master.select("amfi_code"), "amfi_code", "left_semi")
    near = likenesses(held, neighbours).withColumnRenamed("a", "amfi_code")
    # A held scheme is marked by a row of its own, so that it leaves without another join.
    offers = held.join(near, "amfi_code").select("investor_id", F.col("b").alias("amfi_code"), "likeness", F.lit(False).alias("held"))
    own = held.select("investor_id", "amfi_code", F.lit(0.0).alias("likeness"), F.lit(True).alias("held"))
    # Offers are summed where an investor's meet: before that hardly two are alike, and summing would only fill memory.
    scores = spread(offers.unionByName(own), txn, "investor_id").groupBy("investor_id", "amfi_code").agg(F.round(F.sum("likeness"), 9).alias("score"), F.max("held").alias("held"))
    order = Window.partitionBy("investor_id").orderBy(F.desc("score"), "amfi_code")
    ranked = scores.where("not held").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(master.select("amfi_code", "scheme_name"), "amfi_code").select("investor_id", "rank", "amfi_code", "scheme_name", "score")
