"""When a word's use in commit messages jumps, and for how long."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import messages as M

# In a burst a word is so many times as frequent as over the whole history.
FACTOR = 2


def _cheapest(months: Column, counts: Column, rate: Column) -> Column:
    """Per month, whether it belongs to a burst in the cheapest choice for all months together.

    ``months`` holds each month's number of words and ``counts`` how many of them are the word.
    Costs are counted from those of a history without bursts.  The fold keeps the cheapest
    choice that ends calm and the cheapest that ends in a burst; each is (cost, burst
    months, choice), so equal costs go to fewer burst months.
    """
    start = F.log(F.size(months).cast("double"))
    word, other = -F.log(F.lit(float(FACTOR))), F.log1p(-rate) - F.log1p(-FACTOR * rate)

    def choice(cost: Column, bursts: Column, path: Column) -> Column:
        return F.struct(cost.alias("cost"), bursts.alias("bursts"), path.alias("path"))

    def follow(best: Column, i: Column) -> Column:
        k, n = F.get(counts, i), F.get(months, i)
        calm = F.least(best["calm"], best["burst"])
        begun = choice(best["calm"]["cost"] + start, best["calm"]["bursts"], best["calm"]["path"])
        burst = F.least(begun, best["burst"])
        return F.struct(
            choice(calm["cost"], calm["bursts"], F.concat(calm["path"], F.array(F.lit(False)))).alias("calm"),
            choice(
                burst["cost"] + k * word + (n - k) * other, burst["bursts"] + 1, F.concat(burst["path"], F.array(F.lit(True)))
            ).alias("burst"),
        )

    none = F.array().cast("array<boolean>")
    first = F.struct(
        choice(F.lit(0.0), F.lit(0), none).alias("calm"), choice(F.lit(float("inf")), F.lit(0), none).alias("burst")
    )
    steps = F.sequence(F.lit(0), F.size(months) - 1)
    return F.aggregate(steps, first, follow, lambda best: F.least(best["calm"], best["burst"])["path"])


def tag_bursts(commits: DataFrame, more_than: int = 10, stop_words: Iterable[str] | None = None) -> DataFrame:
    """Runs of months in which a word is about twice as frequent as over the repository's history.

    Words come from message heads; stop words, words seen ``more_than`` times or less and words
    that make up half of all are left out.  Each month is calm or in a burst, at the cost of its
    counts under that rate, and each start of a burst costs the log of the number of months.
    Months without words are skipped.  Only one row per repository, month and word is shuffled.

    Returns (repo, word, first_month, last_month, frequency).
    """
    month = F.trunc(F.col("commit_timestamp").cast("date"), "month").alias("month")
    words = commits.where("message is not null and commit_timestamp is not null").select(
        "repo", month, F.explode(M.words(M.message_head())).alias("word")
    )
    counts = words.groupBy("repo", "month", "word").agg(F.count(F.lit(1)).alias("k")).checkpoint()
    months = counts.groupBy("repo", "month").agg(F.sum("k").alias("n")).groupBy("repo").agg(
        F.array_sort(F.collect_list(F.struct("month", "n"))).alias("months"), F.sum("n").alias("total")
    )
    series = counts.where(~F.col("word").isin(list(M.STOP_WORDS if stop_words is None else stop_words)))
    series = series.groupBy("repo", "word").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "k"))).alias("by_month"), F.sum("k").alias("frequency")
    )
    series = series.where(F.col("frequency") > more_than).join(months, "repo").where(FACTOR * F.col("frequency") < F.col("total"))
    used = F.transform("months", lambda m: F.coalesce(F.try_element_at("by_month", m["month"]), F.lit(0).cast("long")))
    series = series.select("repo", "word", "months", used.alias("counts"), (F.col("frequency") / F.col("total")).alias("rate"))
    burst = _cheapest(F.col("months")["n"], F.col("counts"), F.col("rate"))
    series = series.withColumn("burst", burst)
    size = F.size("months")
    inside = lambda i: F.coalesce(F.get("burst", i), F.lit(False))
    edges = lambda outside: F.filter(F.sequence(F.lit(0), size - 1), lambda i: inside(i) & ~inside(i + outside))
    runs = series.withColumn("run", F.explode(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))))
    first, last = F.col("run.first"), F.col("run.last")
    return runs.select(
        "repo",
        "word",
        F.get("months", first)["month"].alias("first_month"),
        F.get("months", last)["month"].alias("last_month"),
        F.aggregate(F.slice("counts", first + 1, last - first + 1), F.lit(0).cast("long"), lambda a, k: a + k).alias("frequency"),
    )
