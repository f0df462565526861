"""What investors own and earned: transactions priced with NAVs, and what follows from them.

The price of a transaction is its scheme's NAV on its day, taken from the cleaned
daily NAV table, so weekends and holidays use the latest earlier NAV. The join
goes by scheme and day: a scheme with a tenth of all transactions is spread over
as many keys as there are days. Later steps work on sums per investor and scheme.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundscope.functions import nan_to_null
from fundscope.operators.quality import check_transactions, clean_nav_history
from fundscope.operators.relational import spread
from fundscope.operators.risk import latest_holdings

DAYS_A_YEAR = 365
#: Halvings of the interval in which a yearly return is sought; more than a double has digits.
HALVINGS = 64


def priced_transactions(txn: DataFrame, nav: DataFrame) -> DataFrame:
    """Clean transactions that name a scheme, each with its ``price``: NULL if there is no NAV above zero for its day."""
    checked = check_transactions(txn.where(F.col("amfi_code").isNotNull())).where("is_clean")
    prices = clean_nav_history(nav).where("nav > 0").select("amfi_code", F.col("date").alias("transaction_day"), F.col("nav").alias("price"))
    columns = ["row_id", "investor_id", "amfi_code", "transaction_day", "transaction_type", "amount"]
    return checked.select(*columns).join(prices, ["amfi_code", "transaction_day"], "left").select(*columns, "price")


def latest_navs(nav: DataFrame) -> DataFrame:
    """Per scheme: the last day of its history and its latest NAV, NULL if it has none."""
    value = nan_to_null("nav")
    return nav.groupBy("amfi_code").agg(
        F.max("date").alias("end_date"), F.max_by(value, F.when(value.isNotNull(), F.col("date"))).alias("latest_nav")
    )


def portfolio_valuation(txn: DataFrame, nav: DataFrame) -> DataFrame:
    """Every investor's units, net investment, present value and gain per scheme, and how many transactions have no price.

    Redemptions subtract. Units are negative where units were redeemed that
    were bought before the table begins.
    """
    sign = F.when(F.col("transaction_type") == "Redemption", -1.0).otherwise(1.0)
    paid = F.when(F.col("price").isNotNull(), sign * F.col("amount"))
    held = priced_transactions(txn, nav).groupBy("investor_id", "amfi_code").agg(
        F.coalesce(F.sum(paid / F.col("price")), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("net_invested"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
    )
    value = F.col("units") * F.col("latest_nav")
    return held.join(latest_navs(nav), "amfi_code", "left").select(
        "investor_id",
        "amfi_code",
        "units",
        "net_invested",
        "latest_nav",
        value.alias("value"),
        (value - F.col("net_invested")).alias("gain"),
        "unpriced",
    )


def sector_shares(holdings: DataFrame) -> DataFrame:
    """Per scheme: ``sectors``, the shares of its latest portfolio by sector; no row if its weights don't sum to more than zero."""
    sector = F.coalesce(F.lower(F.trim("sector")), F.lit("undisclosed"))
    weights = latest_holdings(holdings).groupBy("amfi_code", sector.alias("sector")).agg(F.sum("weight_pct").alias("weight"))
    schemes = weights.groupBy("amfi_code").agg(F.sum("weight").alias("total"), F.collect_list(F.struct("sector", "weight")).alias("lines"))
    shares = F.transform("lines", lambda l: F.struct(l["sector"].alias("sector"), F.try_divide(l["weight"], F.col("total")).alias("share")))
    return schemes.where("total > 0").select("amfi_code", shares.alias("sectors"))


def sector_exposure(valuation: DataFrame, holdings: DataFrame, txn: DataFrame | None = None) -> DataFrame:
    """Money and share per investor and sector, looking through the schemes that the investor holds.

    A holding's value is spread over its scheme's sectors; without a usable
    portfolio it is ``undisclosed``. An investor's exposures sum to the value held. The
    number of tasks follows the rows of ``txn``, which are quicker to count than those of ``valuation``.
    """
    unknown = F.array(F.struct(F.lit("undisclosed").alias("sector"), F.lit(1.0).alias("share")))
    held = valuation.where("value > 0").select("investor_id", "amfi_code", "value").join(sector_shares(holdings), "amfi_code", "left")
    parts = held.select("investor_id", "value", F.explode(F.coalesce("sectors", unknown)).alias("part"))
    # One shuffle by investor serves the sums and the window; before it, no two rows share a sum.
    exposure = spread(parts, txn or valuation, "investor_id").groupBy("investor_id", F.col("part.sector").alias("sector")).agg(F.sum(F.col("value") * F.col("part.share")).alias("exposure"))
    total = F.sum("exposure").over(Window.partitionBy("investor_id"))  # one row per sector
    return exposure.withColumn("share", F.col("exposure") / total)


def yearly_growth(flows: Column, value: Column) -> Column:
    """The growth factor a year at which ``flows`` (``years`` before the end, ``amount``) are worth ``value``.

    Their worth rises with the factor. No factor exceeds the one at which the
    earliest flow alone is worth ``value``, so halving the interval below that
    finds the only solution to all digits, also near a total loss.
    """

    def worth(factor: Column) -> Column:
        return F.aggregate(flows, F.lit(0.0), lambda total, f: total + f["amount"] * F.pow(factor, f["years"]))

    earliest = F.array_max(flows)
    highest = F.pow(value / earliest["amount"], F.lit(1.0) / earliest["years"])

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        high = worth(middle) >= value
        return F.struct(F.when(high, ends["low"]).otherwise(middle).alias("low"), F.when(high, middle).otherwise(ends["high"]).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), highest.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda ends: (ends["low"] + ends["high"]) / 2)


def sip_annual_returns(txn: DataFrame, nav: DataFrame) -> DataFrame:
    """The money-weighted yearly return of each investor's SIP in a scheme whose first instalment is at least a year old.

    Instalments of one day are summed first, so a group has at most one flow a day.
    """
    sips = priced_transactions(txn, nav).where("transaction_type = 'SIP' and price is not null")
    # Shuffled first, as few instalments of a day meet before; the sums per SIP need no other shuffle.
    sips = spread(sips.select("investor_id", "amfi_code", "transaction_day", "amount", "price"), txn, "investor_id", "amfi_code")
    days = sips.groupBy("investor_id", "amfi_code", "transaction_day").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.sum(F.col("amount") / F.col("price")).alias("units")
    )
    ages = days.join(latest_navs(nav).where("latest_nav > 0"), "amfi_code").withColumn("age", F.datediff("end_date", "transaction_day"))
    plans = ages.groupBy("investor_id", "amfi_code", "end_date", "latest_nav").agg(
        F.sum("n").alias("instalments"),
        F.sum("amount").alias("invested"),
        F.sum("units").alias("units"),
        F.max("age").alias("age"),
        F.collect_list(F.struct((F.col("age") / DAYS_A_YEAR).alias("years"), "amount")).alias("flows"),
    )
    plans = plans.where(F.col("age") >= DAYS_A_YEAR).withColumn("value", F.col("latest_nav") * F.col("units"))
    # An array of one element hands the collected flows to the expression, which reads them many times.
    growth = F.transform(F.array(F.struct("flows", "value")), lambda p: yearly_growth(p["flows"], p["value"]))
    return plans.select("investor_id", "amfi_code", "end_date", "instalments", "invested", "value", (growth[0] - 1).alias("annual_return"))


def _purchase_order() -> WindowSpec:
    return Window.partitionBy("investor_id", "amfi_code").orderBy("transaction_day", "row_id")


def _number(c: Column, scale: int = 3) -> Column:
    return c.cast(f"decimal(28,{scale})")


def numbered_units(txn: DataFrame, nav: DataFrame) -> DataFrame:
    """Priced transactions whose units are counted through per investor and scheme, in the order of purchase.

    With ``bought`` units up to a row, ``sold`` units asked for up to it, and
    ``short`` the greatest excess of ``sold`` over ``bought`` so far, the first
    ``sold - short`` units are ``matched`` to redemptions, first in, first out.
    """
    price = F.col("price").cast("decimal(18,6)")
    units = F.round(F.col("amount") / F.col("price"), 3).cast("decimal(20,3)")
    is_sale = F.col("transaction_type") == "Redemption"
    nothing = F.lit(0).cast("decimal(20,3)")
    rows = spread(priced_transactions(txn, nav), txn, "investor_id", "amfi_code").withColumns({"price": price, "units": units})
    in_order = _purchase_order().rowsBetween(Window.unboundedPreceding, 0)
    added = F.when(~is_sale, F.coalesce("units", nothing)).otherwise(nothing)
    asked = F.when(is_sale, F.coalesce("units", nothing)).otherwise(nothing)
    counted = rows.withColumns({"bought": _number(F.sum(added).over(in_order)), "sold": _number(F.sum(asked).over(in_order))})
    excess = F.when(is_sale, F.greatest(F.col("sold") - F.col("bought"), F.lit(0)))
    return counted.withColumn("matched", _number(F.col("sold") - F.coalesce(F.max(excess).over(in_order), F.lit(0))))


def realised_gains(txn: DataFrame, nav: DataFrame) -> DataFrame:
    """The gain of each redemption, its units matched to earlier purchases of the scheme, first in, first out.

    Each redemption covers a known stretch of the numbered units, and its cost is
    the difference of what the units up to the stretch's ends cost. No purchase is
    paired with a redemption, however many there are. Units have three decimals
    and money two, both rounded half up.
    """
    pair, is_sale = ["investor_id", "amfi_code"], F.col("transaction_type") == "Redemption"
    in_order = _purchase_order().rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag("matched", 1, 0).over(_purchase_order())
    # What the first n units cost: the purchases that lie wholly below n, and a part of the next one.
    spent = F.sum(F.when(~is_sale, F.coalesce(F.col("units") * F.col("price"), F.lit(0)))).over(in_order)
    counted = numbered_units(txn, nav).withColumns({"matched_before": _number(before), "spent": _number(F.coalesce(spent, F.lit(0)), 9)})

    # A purchase has one place among the units, its last; a redemption has two, the ends of its stretch.
    # All places come from one pass over the rows and stay in their partition.
    lot = F.when(~is_sale, F.struct("bought", "spent", "price"))
    sale = F.when(is_sale, F.struct(F.monotonically_increasing_id().alias("id"), "row_id", "transaction_day", "units", "price", "matched", "matched_before"))
    places = F.when(is_sale, F.array(_number(F.col("matched_before")), _number(F.col("matched")))).when(F.col("units") > 0, F.array(_number(F.col("bought"))))
    # The id is given before the rows multiply.
    rows = counted.select(*pair, lot.alias("lot"), sale.alias("sale"), places.alias("places"))
    placed = rows.select(*pair, "lot", "sale", F.posexplode("places").alias("end", "place"))
    # The first purchase that reaches a place holds the unit there: coming from above, the latest one seen.
    downward = Window.partitionBy(*pair).orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("lot", F.last("lot", ignorenulls=True).over(downward)).where("sale is not null")
    cost = F.coalesce(F.col("lot.spent") - (F.col("lot.bought") - F.col("place")) * F.col("lot.price"), F.lit(0))
    signed = F.when(F.col("end") == 1, cost).otherwise(-cost)
    sales = found.groupBy(*pair, "sale").agg(F.sum(signed).alias("cost")).select(*pair, "sale.*", "cost")

    taken = F.col("matched") - F.col("matched_before")
    priced = F.col("units").isNotNull()
    gained = sales.select(
        "row_id", *pair, "transaction_day", "units",
        F.when(priced, taken).alias("matched_units"),
        F.when(priced, F.round("cost", 2)).alias("cost"),
        F.when(priced, F.round(taken * F.col("price"), 2)).alias("proceeds"),
    )
    amounts = ["units", "matched_units", "cost", "proceeds"]
    return gained.withColumn("gain", F.col("proceeds") - F.col("cost")).withColumns({c: F.col(c).cast("double") for c in [*amounts, "gain"]})


def open_tax_lots(txn: DataFrame, nav: DataFrame, short_term_days: int = DAYS_A_YEAR) -> DataFrame:
    """Purchases of which units are left after all redemptions, first in, first out, and when each becomes long-term.

    ``cost`` is what the open units cost and ``gain`` what selling them at the
    scheme's latest NAV would realise. Units are long-term once held for more than
    ``short_term_days``; ``days_to_long_term`` counts from the scheme's last day and is
    0 for those that are. Purchases without a price have no units and no lot.
    """
    matched = F.max("matched").over(Window.partitionBy("investor_id", "amfi_code"))
    left = F.least(F.col("units"), F.col("bought") - F.col("all_matched"))
    lots = numbered_units(txn, nav).withColumn("all_matched", matched).where("transaction_type != 'Redemption'")
    lots = lots.withColumn("open_units", left).where("open_units > 0").join(latest_navs(nav), "amfi_code")
    cost = F.round(F.col("open_units") * F.col("price"), 2).cast("double")
    value = F.round(F.col("open_units") * F.col("latest_nav").cast("decimal(18,6)"), 2).cast("double")
    held = F.datediff("end_date", "transaction_day")
    return lots.select(
        "row_id", "investor_id", "amfi_code", "transaction_day",
        F.col("units").cast("double").alias("units"),
        F.col("open_units").cast("double").alias("open_units"),
        cost.alias("cost"),
        F.round(value - cost, 2).alias("gain"),
        F.greatest(short_term_days + 1 - held, F.lit(0)).alias("days_to_long_term"),
    )
