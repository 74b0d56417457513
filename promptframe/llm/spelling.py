"""Grouping of spelling variants: words that differ in one character, found by pivotal grams.

Every word has its bigrams ordered from rare to common. Its prefix are the three
rarest, and its pivots are two of those that share no character, chosen by dynamic
programming so that they are the rarest such pair. One inserted, deleted or replaced
character spoils at most one of the pivots. So of two words one edit apart, the one
whose prefix ends earlier in the order has a pivot in the other's prefix, shifted by
one place at most. Words therefore meet only on an equal bigram at a fitting place in
a word of fitting length, and each pair that meets is verified.

A word's form is its most frequent near word, if that is frequent enough; following
forms leads to the word's root. Null words count as none. Without words the result is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import whole_text
from promptframe.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
# Shifts of place and length from one word to another: replaced, inserted and deleted characters.
SHIFTS = [(0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)]


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 6) -> DataFrame:
    """``key, word`` for every run of Latin letters of some length in whole texts; A-Z are lower-cased."""
    runs = F.regexp_extract_all(whole_text(F.col(text)), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(key), F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def pivots(prefix: Column) -> Column:
    """Of grams ``common, gram, at`` the two without a shared character that are least common together.

    Grams are taken by place. Only neighbours overlap, so that a gram can join the
    cheapest of all before it, or of all but the last if that is its neighbour.
    """
    cheapest = "struct<common:bigint,at:int,gram:string>"
    start = F.struct(F.lit(-2).alias("last"), F.lit(None).cast(cheapest).alias("earlier"), F.lit(None).cast(cheapest).alias("all"),
                     F.lit(None).cast(f"struct<cost:bigint,first:{cheapest},second:{cheapest}>").alias("pair"))

    def step(state: Column, gram: Column) -> Column:
        other = F.when(state["last"] < gram["at"] - 1, state["all"]).otherwise(state["earlier"])
        own = F.struct(gram["common"].alias("common"), gram["at"].alias("at"), gram["gram"].alias("gram"))
        pair = F.when(other.isNotNull(), F.struct((other["common"] + own["common"]).alias("cost"), other.alias("first"), own.alias("second")))
        return F.struct(gram["at"].alias("last"), state["all"].alias("earlier"), F.least(state["all"], own).alias("all"),
                        F.least(state["pair"], pair).alias("pair"))

    by_place = F.array_sort(F.transform(prefix, lambda g: F.struct(g["at"].alias("at"), g["common"].alias("common"), g["gram"].alias("gram"))))
    return F.aggregate(by_place, start, step, lambda state: F.array(state["pair"]["first"], state["pair"]["second"]))


def gram_profiles(words: DataFrame) -> DataFrame:
    """``words`` with ``prefix``, the three rarest bigrams and any equal to the third, and ``last``, that third one."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select("word", "n", F.explode(F.transform(places, lambda at: F.struct(at.alias("at"), F.substring("word", at, F.lit(2)).alias("gram")))).alias("g")) \
        .select("word", "n", "g.*")
    common = grams.groupBy("gram").agg(F.count("*").alias("common"))
    rated = grams.join(common, "gram").groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct("common", "gram", "at"))).alias("grams"))
    last = F.struct(F.col("grams")[2]["common"].alias("common"), F.col("grams")[2]["gram"].alias("gram"))
    return rated.withColumn("last", last).select(
        "word", "n", "last", F.filter("grams", lambda g: F.struct(g["common"], g["gram"]) <= F.col("last")).alias("prefix"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of distinct words of ``words`` (``word, n``) one edit apart, both ways."""
    profiles = materialize(gram_profiles(words))
    indexed = profiles.select("word", "n", "last", F.length("word").alias("length"), F.inline("prefix")).drop("common")
    shifts = F.array(*[F.struct(F.lit(a).alias("by"), F.lit(b).alias("longer")) for a, b in SHIFTS])
    sought = profiles.select(F.col("word").alias("own"), F.col("n").alias("own_n"), F.col("last").alias("own_last"), F.explode(pivots(F.col("prefix"))).alias("pivot")) \
        .select("own", "own_n", "own_last", "pivot.gram", "pivot.at", F.inline(shifts)) \
        .select("own", "own_n", "own_last", "gram", (F.col("at") + F.col("by")).alias("at"), (F.length("own") + F.col("longer")).alias("length"))
    met = sought.join(indexed, ["gram", "at", "length"]).where("own_last <= last AND own != word AND levenshtein(own, word, 1) = 1")
    swap = F.col("own") > F.col("word")
    ends = [F.struct(F.col(w).alias("word"), F.col(n).alias("n")) for w, n in (("own", "own_n"), ("word", "n"))]
    pairs = met.select(F.when(swap, ends[1]).otherwise(ends[0]).alias("a"), F.when(swap, ends[0]).otherwise(ends[1]).alias("b")).distinct()
    both = F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return pairs.select(F.inline(both))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word, form``) with ``root``, the last word reached. Every round doubles the steps taken."""
    rooted = materialize(forms.withColumn("root", F.coalesce("form", "word")))
    while True:
        further = rooted.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("next"))
        rooted = materialize(rooted.join(further, "root", "left").withColumn("moved", F.col("next").isNotNull())
                             .withColumn("root", F.coalesce("next", "root")).drop("next"))
        if rooted.where("moved").isEmpty():
            return rooted.drop("moved")


def spelling_groups(words: DataFrame, word: str = "word", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that occurs ``least_count`` times in ``words``.

    ``n_near`` counts the words one edit apart. The most frequent of them (the first in code
    point order among equals) is the word's form if it occurs ``ratio`` times as often.
    Words shorter than ``least_length`` characters, 4 at least, are left out.
    """
    if least_length < 4:
        raise ValueError("words need at least 4 characters for two pivots")
    counted = materialize(words.select(F.col(word).alias("word")).where(F.length("word") >= least_length)
                          .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"))
    return with_roots(found).select("word", "form", "root", "n", "n_near", "form_n")
