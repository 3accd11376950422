"""The restaurant market by country, city and single cuisine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.cleaning import has_text
from feedmart.functions.numbers import as_integer, as_number
from feedmart.operators.history import latest_rows
from feedmart.workspace import stored


def single_cuisines(text: str) -> Column:
    """Each cuisine of a comma-separated text once, without outer spaces and tabs; empty for NULL."""
    parts = F.transform(F.split(text, ","), lambda c: F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", ""))
    return F.coalesce(F.array_distinct(F.filter(parts, lambda c: c != "")), F.array().cast("array<string>"))


def current_market(listings: DataFrame) -> DataFrame:
    """The current row of every restaurant with `city` filled, its `rating` and its `cuisine_list`.

    Unrated restaurants (no number, or 0) have a NULL rating. The list holds each cuisine
    of the comma-separated text once, without outer spaces and tabs.
    """
    rating = as_number("aggregate_rating")
    return latest_rows(listings).select(
        "restaurant_id",
        "restaurant_name",
        "country_code",
        F.when(has_text("city"), F.col("city")).otherwise(F.lit("NA")).alias("city"),
        F.when(rating != 0, rating).alias("rating"),
        as_integer("votes", "bigint").alias("votes"),
        "price_range",
        "has_online_delivery",
        single_cuisines("cuisines").alias("cuisine_list"),
    )


def cuisine_market(listings: DataFrame) -> DataFrame:
    """Restaurants, ratings, price level and online delivery per country, city and cuisine.

    Subtotals per country and city, country and cuisine, and country have NULL where they
    sum. Each restaurant adds one row without a cuisine, which carries the subtotals over
    cuisines, so a restaurant with several cuisines counts once there.
    """
    each = current_market(listings).withColumn(
        "cuisine", F.explode(F.array_append("cuisine_list", F.lit(None).cast("string")))
    )
    online = (F.col("has_online_delivery") == 1).cast("int")
    levels = [["country_code", "cuisine", "city"], ["country_code", "cuisine"]]
    return (
        each.groupingSets([[F.col(c) for c in level] for level in levels], "country_code", "cuisine", "city")
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.avg("rating").alias("mean_rating"),
            F.avg("price_range").alias("mean_price_range"),
            F.avg(online).alias("online_share"),
        )
        .select("country_code", "city", "cuisine", "restaurants", "mean_rating", "mean_price_range", "online_share")
    )


def cuisine_leaders(listings: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best-rated restaurants per country, city and cuisine, by rating, votes and id.

    Spark keeps only the first `k` rows of each group in every task before it shuffles.
    """
    rated = current_market(listings).where("rating is not null").withColumn("cuisine", F.explode("cuisine_list"))
    best = Window.partitionBy("country_code", "city", "cuisine").orderBy(
        F.desc_nulls_last("rating"), F.desc_nulls_last("votes"), "restaurant_id"
    )
    return (
        rated.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k)
        .select("country_code", "city", "cuisine", "place", "restaurant_id", "restaurant_name", "rating", "votes")
    )


#: Menus are found by up to so many common cuisines; those that can have more in common are compared directly.
COMMON_CUISINES = 4


def _choices(menu: str, most: int) -> Column:
    """Every choice of one to `most` cuisines of a sorted menu, as `text` with its number of cuisines `n`."""
    none = F.array(F.struct(F.lit("").alias("text"), F.lit(0).alias("n")))

    def with_cuisine(chosen: Column, cuisine: Column) -> Column:
        longer = F.struct(F.concat(chosen["text"], F.lit(","), cuisine).alias("text"), (chosen["n"] + 1).alias("n"))
        return F.when(chosen["n"] < most, longer)

    def grow(found: Column, cuisine: Column) -> Column:
        more = F.transform(found, lambda chosen: with_cuisine(chosen, cuisine))
        return F.concat(found, F.filter(more, lambda x: x.isNotNull()))

    return F.filter(F.aggregate(menu, none, grow), lambda x: x["n"] > 0)


def similar_menus(menus: DataFrame, k: int, most: int = COMMON_CUISINES) -> DataFrame:
    """For every menu (`own`), the `k` menus (`other`) of its city with the greatest `similarity`, itself included.

    `menus` has country_code, city, menu (sorted cuisines), menu_id and rating. Equally similar menus
    come by rating, then id.

    Of all menus that hold the same choice of cuisines, the ones with the fewest cuisines are the most similar to any
    menu that holds it too. So the first `k` of each choice are enough, and the work grows with the menus, not with
    their pairs. Only menus of more than `most` cuisines are also compared with each other.
    """
    city = ["country_code", "city"]
    order = [F.desc_nulls_last("rating"), F.col("other")]
    sized = menus.withColumn("size", F.size("menu"))
    choices = sized.select(*city, "menu_id", "rating", "size", F.inline(_choices("menu", most)))
    first = Window.partitionBy(*city, "text").orderBy("size", F.desc_nulls_last("rating"), "menu_id")
    best = choices.withColumn("at", F.row_number().over(first)).where(F.col("at") <= k)
    best = best.select(*city, "text", F.col("menu_id").alias("other"), "rating", F.col("size").alias("other_size"))
    own = choices.select(*city, "text", F.col("menu_id").alias("own"), "size", "n")
    pair = ["own", "other", "rating"]
    by_choice = own.join(best, [*city, "text"]).select(
        *pair, (F.col("n") / (F.col("size") + F.col("other_size") - F.col("n"))).alias("similarity")
    )

    long = sized.where(F.col("size") > most)
    others = long.select(*city, F.col("menu_id").alias("other"), "rating", F.col("menu").alias("other_menu"))
    common = F.size(F.array_intersect("menu", "other_menu"))
    direct = long.select(*city, F.col("menu_id").alias("own"), "menu").join(others, city).where(common > most)
    direct = direct.select(*pair, (common / F.size(F.array_union("menu", "other_menu"))).alias("similarity"))

    found = by_choice.unionByName(direct).repartition("own").groupBy(*pair).agg(F.max("similarity").alias("similarity"))
    nearest = Window.partitionBy("own").orderBy(F.desc("similarity"), *order)
    return found.withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= k).select("own", "other", "similarity")


def similar_restaurants(listings: DataFrame, k: int = 10) -> DataFrame:
    """For every restaurant, the `k` others of its city with the most similar cuisines.

    Similarity is the share of cuisines that both have among those that either has. Equally
    similar ones come by rating, then id. Restaurants without a country, city or cuisine take no part.

    Restaurants of a city that offer the same cuisines have the same neighbours, so menus (sets
    of cuisines) are compared, not restaurants. A menu has the id of its best restaurant. Its list has one place more
    than asked for, as each restaurant leaves itself out. At most k + 1 menus can fill it: those whose best
    restaurants come first.
    """
    city = ["country_code", "city"]
    everyone = latest_rows(listings).where(F.col("country_code").isNotNull() & has_text("city")).select(
        *city,
        F.array_sort(single_cuisines("cuisines")).alias("menu"),
        "restaurant_id",
        "restaurant_name",
        as_number("aggregate_rating").alias("rating"),
    )
    order = [F.desc_nulls_last("rating"), F.col("restaurant_id")]
    alike = Window.partitionBy(*city, "menu").orderBy(*order)
    everyone = everyone.where(F.size("menu") > 0).withColumns(
        {"rank": F.row_number().over(alike), "menu_id": F.first("restaurant_id").over(alike)}
    )
    everyone = stored(everyone, "menus")

    near = similar_menus(everyone.where("rank = 1").select(*city, "menu", "menu_id", "rating"), k + 1)
    best = everyone.where(F.col("rank") <= k + 1).select(
        F.col("menu_id").alias("other"), "restaurant_id", "restaurant_name", "rating"
    )
    first = Window.partitionBy("own").orderBy(F.desc("similarity"), *order)
    near = near.join(best, "other").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    found = F.struct("n", F.col("restaurant_id").alias("id"), "restaurant_name", "similarity", "rating")
    lists = near.groupBy(F.col("own").alias("menu_id")).agg(F.array_sort(F.collect_list(found)).alias("found"))

    others = F.filter("found", lambda r: r["id"] != F.col("restaurant_id"))
    return (
        everyone.select("menu_id", "restaurant_id")
        .join(lists, "menu_id")
        .select("restaurant_id", F.posexplode(F.slice(others, 1, k)).alias("at", "other"))
        .select(
            "restaurant_id",
            (F.col("at") + 1).alias("place"),
            F.col("other.id").alias("similar_id"),
            F.col("other.restaurant_name").alias("similar_name"),
            "other.similarity",
            "other.rating",
        )
    )
