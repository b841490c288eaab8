"""Market-basket features per product, user, order and user x product pair.

Inputs are the cleaned tables of ``operators.cleaning``: valid lines (``product_id``,
``order_id``, int ``add_to_cart_order`` and ``reordered``), valid orders (int ``order_number``,
int ``dspo``) and their inner join. Every feature set is one ``groupBy().agg()`` per key level, so
Spark combines partial aggregates before each shuffle and a very large user or product is
folded map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworks.functions.columns import composite_key, digits_to_int, numeric_id, safe_ratio

PAIR_KEY = ["user_id", "product_id"]


def product_sales(lines: DataFrame) -> DataFrame:
    """Lines sold per product: ``product_id, prod_cnt``. No join, so orphan lines count."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("prod_cnt"))


def product_reorder_features(lines: DataFrame) -> DataFrame:
    """Reorders, lines and reorder rate per product.

    ``prod_sum_rod`` sums the non-NULL flags (NULL if all are NULL); ``prod_rod_rate`` is their
    mean, so its divisor is the number of non-NULL flags, not ``prod_cnt``.
    """
    return lines.groupBy("product_id").agg(
        F.sum("reordered").cast("bigint").alias("prod_sum_rod"),
        F.count(F.lit(1)).alias("prod_cnt"),
        F.avg("reordered").alias("prod_rod_rate"))


def user_order_features(orders: DataFrame) -> DataFrame:
    """Mean day gap and order count per user over valid orders.

    A blank gap was read as 0, so first orders count as 0 in the mean; NULL gaps are skipped.
    Orders without lines count, and an order sent twice counts twice.
    """
    return orders.groupBy("user_id").agg(
        F.avg("dspo").alias("u_avg_day_gap"),
        F.count(F.lit(1)).alias("u_ord_cnt"))


def user_product_set(joined: DataFrame) -> DataFrame:
    """Distinct products (sorted), their number and the total of joined lines per user.

    The set is folded map-side by ``collect_set``, so a user's partial sets, not their lines,
    cross the shuffle; its size is bounded by the number of products.
    """
    return (joined.groupBy("user_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("prod_records"),
                 F.count(F.lit(1)).alias("_lines"))
            .select("user_id", "prod_records",
                    F.size("prod_records").alias("prod_uni_size"),
                    F.col("_lines").cast("float").alias("prod_total_size")))


def user_product_list(joined: DataFrame, sep: str = ",") -> DataFrame:
    """The distinct products of a user as one delimited text, with line and distinct counts."""
    return (joined.groupBy("user_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("_set"),
                 F.count("product_id").alias("prod_count"))
            .select("user_id", F.array_join("_set", sep).alias("product_ids"), "prod_count",
                    F.size("_set").cast("bigint").alias("prod_discount")))


def order_basket_size(lines: DataFrame) -> DataFrame:
    """Lines per order, repeated products and repeated rows included: ``order_id, basket_size``."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))


def user_avg_basket_size(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean lines per order per user. Orders without lines are left out, not counted as 0.

    Lines are counted per order before the join, so the join carries one row per order.
    """
    return avg_basket_size(orders, order_basket_size(lines))


def avg_basket_size(orders: DataFrame, sizes: DataFrame) -> DataFrame:
    """Mean lines per order per user, from the basket sizes of the orders."""
    return (orders.select("order_id", "user_id").join(sizes, "order_id", "inner")
            .groupBy("user_id").agg(F.avg("basket_size").alias("u_avg_ord_prods")))


def user_product_lines(joined: DataFrame) -> DataFrame:
    """Joined lines labelled with the text key ``user_id + '_' + product_id``."""
    return joined.select(composite_key("user_id", "product_id").alias("user_prod"),
                         "order_number", "order_id", "order_hour_of_day", "add_to_cart_order")


def _last_order_struct() -> F.Column:
    # Greatest order number wins; among distinct orders with that number, the greatest numeric id.
    return F.max(F.struct(F.col("order_number").alias("n"), numeric_id("order_id").alias("k"),
                          F.col("order_id").alias("id"),
                          F.col("order_hour_of_day").alias("hour"))).alias("_last")


def _pair_stat_aggs() -> list[F.Column]:
    return [F.count_distinct("order_id").alias("orders_cnt"),
            F.avg("add_to_cart_order").alias("avg_pos_in_cart"),
            F.count(F.lit(1)).alias("_lines")]


def user_product_stats(joined: DataFrame) -> DataFrame:
    """Per pair: distinct orders, mean cart position and number of lines (as float)."""
    return (joined.groupBy(*PAIR_KEY).agg(*_pair_stat_aggs())
            .select(*PAIR_KEY, "orders_cnt", "avg_pos_in_cart",
                    F.col("_lines").cast("float").alias("prod_size")))


def user_product_last_order(joined: DataFrame) -> DataFrame:
    """Per pair, the order with the greatest order number, compared as integers, and its hour."""
    return (joined.groupBy(*PAIR_KEY).agg(_last_order_struct())
            .select(*PAIR_KEY, F.col("_last.n").alias("max_ord_num"),
                    F.col("_last.id").alias("last_order_id"),
                    F.col("_last.hour").alias("last_order_hour")))


def user_product_cross_features(joined: DataFrame) -> DataFrame:
    """Pair statistics and last order side by side, in one aggregation over the joined lines.

    Few lines share both pair and order, so combining them before the shuffle would sort every line and save none. The
    lines are dealt by pair as they are, and each task sorts only its own small share.
    """
    return (joined.repartition(*PAIR_KEY).groupBy(*PAIR_KEY).agg(*_pair_stat_aggs(), _last_order_struct())
            .select(*PAIR_KEY, "orders_cnt", "avg_pos_in_cart",
                    F.col("_lines").cast("float").alias("prod_size"),
                    F.col("_last.n").alias("max_ord_num"),
                    F.col("_last.id").alias("last_order_id"),
                    F.col("_last.hour").alias("last_order_hour")))


def user_product_share(joined: DataFrame) -> DataFrame:
    """A product's share of all the lines its user bought; a user's shares add up to 1.

    The user total is a window sum over the pair counts, so no second join is needed; a user's
    window holds at most one row per product.
    """
    pairs = joined.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("_lines"))
    total = F.sum("_lines").over(Window.partitionBy("user_id"))
    return pairs.select(*PAIR_KEY, F.col("_lines").cast("float").alias("prod_size"),
                        total.cast("float").alias("prod_total_size"),
                        safe_ratio("_lines", total).alias("prod_rate"))


def with_user_share(pairs: DataFrame) -> DataFrame:
    """Cross features with the user's number of lines, ``prod_total_size``, and the pair's share of them."""
    total = F.sum("prod_size").over(Window.partitionBy("user_id"))
    return pairs.select("*", total.cast("float").alias("prod_total_size"),
                        safe_ratio("prod_size", total).alias("prod_rate"))


def repurchase_cycle(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user and product: orders and days since it was last bought, and the mean orders and days
    from one purchase to the next (NULL for a single purchase).

    Each order carries its user's running number of orders and days, so a pair needs only its first
    and last order. A missing day gap counts as 0; repeated rows count once.
    """
    once = orders.select("user_id", "order_id", "order_number", F.coalesce("dspo", F.lit(0)).alias("gap")).distinct()
    user = Window.partitionBy("user_id")
    # Orders with the same number are all counted at that number.
    so_far = user.orderBy("order_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = once.select("user_id", "order_id", "order_number", F.count(F.lit(1)).over(so_far).alias("n"),
                         F.sum("gap").over(so_far).alias("days"), F.count(F.lit(1)).over(user).alias("all_n"),
                         F.sum("gap").over(user).alias("all_days"))
    bought = placed.join(lines.select("order_id", "product_id").distinct(), "order_id")
    order = F.struct("order_number", "n", "days", "all_n", "all_days")
    # Pairs are first reduced to one row per order number, so no set of numbers is held.
    pairs = (bought.groupBy(*PAIR_KEY, "order_number").agg(F.max(order).alias("o")).groupBy(*PAIR_KEY)
             .agg(F.min("o").alias("first"), F.max("o").alias("last"), (F.count(F.lit(1)) - 1).alias("steps")))
    return pairs.select(
        *PAIR_KEY, (F.col("last.all_n") - F.col("last.n")).alias("orders_since"),
        (F.col("last.all_days") - F.col("last.days")).alias("days_since"),
        safe_ratio(F.col("last.order_number") - F.col("first.order_number"), "steps").alias("order_cycle"),
        safe_ratio(F.col("last.days") - F.col("first.days"), "steps").alias("day_cycle"))


def user_reorder_rate(joined: DataFrame) -> DataFrame:
    """Per user: reorders among the lines bought and their share of the non-NULL flags."""
    return joined.groupBy("user_id").agg(
        F.sum("reordered").cast("bigint").alias("u_reorder_cnt"),
        F.avg("reordered").alias("u_reorder_rate"))


def user_favorite_product(joined: DataFrame) -> DataFrame:
    """Per user, the product on the most lines (ties: the greatest product id text)."""
    pairs = joined.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("prod_size"))
    best = F.max(F.struct("prod_size", "product_id")).alias("_best")
    return (pairs.groupBy("user_id").agg(best)
            .select("user_id", F.col("_best.product_id").alias("favorite_product"),
                    F.col("_best.prod_size").alias("prod_size")))


def product_buyer_counts(joined: DataFrame) -> DataFrame:
    """Per product: distinct users and distinct orders that bought it."""
    return joined.groupBy("product_id").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct("order_id").alias("prod_orders"))


def order_hour_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per hour of day: valid order rows and the lines they hold (NULL hour is its own row)."""
    sizes = order_basket_size(lines)
    per_order = (orders.select(digits_to_int("order_hour_of_day").alias("order_hour"), "order_id")
                 .join(sizes, "order_id", "left"))
    return per_order.groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("basket_size"), F.lit(0)).cast("bigint").alias("lines"))


def user_last_basket(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user, the latest valid order by order number, with its evaluation set and size."""
    last = F.max(F.struct(F.col("order_number").alias("n"), numeric_id("order_id").alias("k"),
                          F.col("order_id").alias("id"), F.col("eval_set").alias("es")))
    latest = (orders.groupBy("user_id").agg(last.alias("_last"))
              .select("user_id", F.col("_last.id").alias("last_order_id"),
                      F.col("_last.n").alias("last_order_number"),
                      F.col("_last.es").alias("last_eval_set")))
    sizes = order_basket_size(lines).withColumnRenamed("order_id", "last_order_id")
    return (latest.join(sizes, "last_order_id", "left")
            .select("user_id", "last_order_id", "last_order_number", "last_eval_set",
                    F.coalesce("basket_size", F.lit(0)).alias("basket_size")))


def user_feature_table(orders: DataFrame, lines: DataFrame, joined: DataFrame) -> DataFrame:
    """One row per user of the valid orders: order features, product-set sizes, basket size.

    Users without a joined line keep their row, with NULL set sizes and basket size.
    """
    sets = (joined.groupBy("user_id")
            .agg(F.size(F.collect_set("product_id")).alias("prod_uni_size"),
                 F.count(F.lit(1)).alias("prod_total_size")))
    return (user_order_features(orders)
            .join(sets, "user_id", "left")
            .join(user_avg_basket_size(orders, lines), "user_id", "left")
            .select("user_id", "u_ord_cnt", "u_avg_day_gap", "prod_uni_size", "prod_total_size",
                    "u_avg_ord_prods"))


def pair_feature_matrix(orders: DataFrame, lines: DataFrame, joined: DataFrame) -> DataFrame:
    """One wide row per pair with pair, user and product features, as a model consumes them.

    Product features cover every valid line of the product (orphans included). They join first, while
    the pairs are narrow. A task looks pairs up in its part of the products, one row each, so the many
    pairs of a popular product are not sorted. The share then comes from a window, which leaves the
    pairs partitioned by user, so the user features join without another shuffle of the pairs.
    """
    cross = user_product_cross_features(joined)
    users = (user_order_features(orders)
             .join(user_avg_basket_size(orders, lines), "user_id", "left"))
    products = product_reorder_features(lines).select("product_id", "prod_cnt", "prod_rod_rate")
    wide = with_user_share(cross.join(products.hint("shuffle_hash"), "product_id", "inner")).join(users, "user_id", "inner")
    return wide.select(*PAIR_KEY, "orders_cnt", "avg_pos_in_cart", "prod_size", "max_ord_num",
                       "last_order_id", "last_order_hour", "prod_rate", "u_avg_day_gap",
                       "u_ord_cnt", "u_avg_ord_prods", "prod_cnt", "prod_rod_rate")
