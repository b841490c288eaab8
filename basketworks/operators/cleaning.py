"""Cleaning of raw order tables: keep rows with valid ids, type the numeric fields once.

Raw orders (``baskets``) and order lines (``basket_lines``) are all text, as exported. An order
is valid when its ``order_number`` is a plain digit string, a line when its ``product_id`` is.
Ids stay text, so they compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.functions.columns import (
    DIGITS, day_gap, digits_to_int, is_digits, is_int32, strip_white_space,
)
from basketworks.session import use_small_partitions

ORDER_COLUMNS = ["order_id", "user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order", "placed_at"]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def require_columns(df: DataFrame, needed: list[str], table: str) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}; it has {df.columns}")


def with_reorder_flag(lines: DataFrame) -> DataFrame:
    """Accepts the reorder flag under the name ``recorded`` when ``reordered`` is absent."""
    if "reordered" not in lines.columns and "recorded" in lines.columns:
        return lines.withColumnRenamed("recorded", "reordered")
    return lines


def order_number_text(repair_whitespace: bool = False):
    num = F.col("order_number")
    return strip_white_space(num) if repair_whitespace else num


def clean_baskets(baskets: DataFrame, repair_whitespace: bool = False) -> DataFrame:
    """Orders whose order number is a plain digit string, typed.

    ``order_number`` becomes an int ('03' gives 3) and ``dspo`` replaces
    ``days_since_prior_order`` ('' gives 0, '7.0' gives 7, anything else NULL). Other columns keep
    their input values and place. Repeated rows stay; the export header row goes. With
    ``repair_whitespace`` all white space is removed from the order number first, so ' 3 ' is kept.
    """
    require_columns(baskets, ["order_id", "user_id", "order_number"], "baskets")
    num = order_number_text(repair_whitespace)
    out = []
    for c in baskets.columns:
        if c == "order_number":
            out.append(num.try_cast("int").alias("order_number"))
        elif c == "days_since_prior_order":
            out.append(day_gap(c).alias("dspo"))
        else:
            out.append(F.col(c))
    return baskets.where(num.rlike(DIGITS)).select(*out)


def clean_basket_lines(lines: DataFrame) -> DataFrame:
    """Lines whose product id is a plain digit string; cart position and flag as ints.

    ``add_to_cart_order`` and ``reordered`` become NULL unless they are digit strings. Orphan
    lines and repeated rows stay; ids keep their exact text.
    """
    lines = with_reorder_flag(lines)
    require_columns(lines, ["order_id", "product_id"], "basket_lines")
    out = []
    for c in lines.columns:
        if c in ("add_to_cart_order", "reordered"):
            out.append(digits_to_int(c).alias(c))
        else:
            out.append(F.col(c))
    return lines.where(is_digits("product_id")).select(*out)


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of an order row and a line row with equal ``order_id`` (inner join).

    Orders without lines and orphan lines drop out; repeated rows are not merged, so an order
    sent twice doubles its lines. NULL ids never match.
    """
    use_small_partitions(orders.sparkSession)
    return orders.join(lines, "order_id", "inner")


def order_lines_joined(baskets: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned orders joined to their cleaned lines: the input of all user and pair features."""
    return join_order_lines(clean_baskets(baskets), clean_basket_lines(lines))


def rejected_rows(baskets: DataFrame, lines: DataFrame) -> DataFrame:
    """Every raw row the feature job drops or cannot match, with a reason.

    Orders with a bad order number ('bad_order_number'), lines with a bad product id
    ('bad_product_id') and valid lines whose order id matches no valid order ('no_order').
    Columns: source, order_id, reason, bad_value.
    """
    bad_orders = (baskets.where(~is_digits("order_number"))
                  .select(F.lit("baskets").alias("source"), "order_id",
                          F.lit("bad_order_number").alias("reason"),
                          F.col("order_number").alias("bad_value")))
    bad_lines = (lines.where(~is_digits("product_id"))
                 .select(F.lit("basket_lines").alias("source"), "order_id",
                         F.lit("bad_product_id").alias("reason"),
                         F.col("product_id").alias("bad_value")))
    valid_ids = baskets.where(is_digits("order_number")).select("order_id")
    orphans = (lines.where(is_digits("product_id")).select("order_id")
               .join(valid_ids, "order_id", "left_anti")
               .select(F.lit("basket_lines").alias("source"), "order_id",
                       F.lit("no_order").alias("reason"), F.col("order_id").alias("bad_value")))
    return bad_orders.unionByName(bad_lines).unionByName(orphans)


def order_validity_flags(baskets: DataFrame) -> DataFrame:
    """For every raw order row, whether its numeric text fields parse as 32-bit integers."""
    return baskets.select("order_id",
                          is_int32("order_number").alias("order_number_ok"),
                          is_int32("order_dow").alias("order_dow_ok"),
                          is_int32("order_hour_of_day").alias("hour_ok"))
