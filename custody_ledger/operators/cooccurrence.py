"""Count item pairs that co-occur in more than one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.skew import find_hot_keys, salted_join
from custody_ledger.sources.scratch import materialize

# Baskets are split into chunks of about this many items; each pair of chunks is one unit of work.
ITEMS_PER_CHUNK = 256


def frequent_pairs(
    df: DataFrame, basket: str, item: str, chunk_size: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in at least two baskets, with their count ``together`` and ``lift``.

    Two lossless pruning rules keep the number of candidate pairs close to the output size. Items found in
    only one basket are dropped. The largest basket is excluded from pair generation: any qualifying pair
    also occurs in another basket, so its presence in the largest is checked by lookup.
    """
    basket_items = materialize(
        df.selectExpr(f"{basket} AS basket", f"{item} AS item").distinct()
    )
    basket_sizes = basket_items.groupBy("basket").agg(*named_exprs(size="count(*)"))
    num_baskets, largest_basket = basket_sizes.selectExpr(
        "count(*)", "max(struct(size, basket)).basket"
    ).first()
    in_largest = col("basket") == lit(largest_basket)
    item_stats = basket_items.groupBy("item").agg(
        count("*").alias("baskets"), F.max(in_largest).alias("in_largest")
    )
    item_stats = materialize(item_stats.filter("baskets > 1"))

    candidates = salted_join(
        basket_items.filter(~in_largest), item_stats.select("item"), ["item"], "semi"
    )
    items_with_basket_size = salted_join(
        candidates,
        basket_sizes,
        ["basket"],
        hot=find_hot_keys(basket_items, ["basket"]),
    )
    pair_counts = (
        _generate_pairs_by_chunk(items_with_basket_size, chunk_size)
        .groupBy("item_a", "item_b")
        .count()
    )
    for suffix in "ab":
        pair_counts = pair_counts.join(
            item_stats.toDF(*(f"{name}_{suffix}" for name in item_stats.columns)),
            f"item_{suffix}",
        )
    support_sql = "count + int(in_largest_a AND in_largest_b) AS together"
    lift_sql = (
        f"double(together) * {num_baskets} / (double(baskets_a) * baskets_b) AS lift"
    )
    pairs = pair_counts.selectExpr(
        "item_a", "item_b", support_sql, "baskets_a", "baskets_b"
    )
    return pairs.filter("together > 1").selectExpr("*", lift_sql)


def _generate_pairs_by_chunk(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate each basket's item pairs from at most two chunks at a time, to spread large baskets across tasks."""
    chunked = basket_items.selectExpr(
        "basket",
        "item",
        f"int(ceil(size / {chunk_size})) AS parts",
        "pmod(hash(item), parts) AS part",
    )
    replicated = chunked.selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
    chunk_pairs = replicated.groupBy(
        "basket", *named_exprs(low="least(part, other)", high="greatest(part, other)")
    ).agg(
        *named_exprs(
            firsts="collect_list(item) FILTER (WHERE part <= other)",
            seconds="collect_list(item) FILTER (WHERE part >= other)",
        )
    )
    item_pairs = chunk_pairs.selectExpr(
        "low < high AS across", "seconds", "explode(firsts) AS first"
    ).selectExpr("across", "first", "explode(seconds) AS second")
    return item_pairs.filter("across OR first < second").selectExpr(
        "least(first, second) AS item_a", "greatest(first, second) AS item_b"
    )
