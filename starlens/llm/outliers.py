"""Quality rules: plain limits on a text's words, then outliers among texts of its kind.

Five statistics of each text, transformed to spread evenly, are compared with those of the
texts of the same language and source. Their centre and covariance come from the half of
texts that lie closest together (the minimum covariance determinant), found in a few steps
of distances and new estimates, so outliers do not hide themselves while they are fewer than
the others. Small groups say little of what is usual, so their centre is drawn towards that
of their language, and a rare language's towards that of all texts. A text whose Mahalanobis
distance is beyond ``LIMIT`` is rejected. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.sources.checkpoints import materialize

SPACES = r"[\x20\x09-\x0D]+"
STATISTICS = ("word_length", "symbols", "repeats", "lines", "exclamations")
#: Spread that each statistic has at least, so that a text is no outlier for a trifle.
LEAST_SPREAD = (0.12, 0.25, 0.12, 0.15, 0.25)
#: Rows that the least spread counts as in a group's covariance, and the language's centre in the group's.
PRIOR_ROWS = 20
#: Makes up for the closest half of a group spreading less than all of it.
WIDEN = 2.6
#: Squared distance of a rejected text: one in 10 ** 9 of normally spread ones is beyond it.
LIMIT = 50.0
#: Groups that are sent to every task; more are joined by a shuffle.
MOST_SENT = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``.

    Sorts the windows' hashes, each with its place in the low bits, so equal windows meet.
    """
    def windows(w: Column) -> Column:
        places = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(w)))) - 1
        value = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        return _let(places, lambda low: F.struct(low.alias("low"), F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: value(i).bitwiseOR(low).bitwiseXOR(low).bitwiseOR(i.cast("long")))).alias("s")))

    def places(v: Column) -> Column:
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(F.lit(0), v["low"]), F.lit(False))
        twice = F.filter(v["s"], lambda x, i: same(x, F.get(v["s"], i - 1)) | same(x, F.get(v["s"], i + 1)))
        return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(v["low"])))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(x - F.get(p, i - 1), F.lit(3).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda s, x: s + x)

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(_let(_let(_let(words, windows), places), covered))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``stats``, a struct of counts and the vector ``x`` of ``STATISTICS``, to ``documents``."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES, -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.regexp_replace(x, SPACES, "")) > 0)
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    duplicates = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("twice")))
    rows = documents.withColumns({"_c": counts, "_l": duplicates, "_s": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                                  "_e": F.regexp_count(text, F.lit("!")).cast("long")})
    n, chars = F.greatest(F.lit(1), "_c.n_words"), F.greatest(F.lit(1), "_c.word_chars")
    vector = (F.log(chars / n), F.log1p(200 * F.col("_s") / chars), F.asin(F.sqrt(F.col("_c.n_repeat_words") / n)),
              F.asin(F.sqrt(F.col("_l.twice") / F.greatest(F.lit(1), "_l.n"))), F.log1p(200 * F.col("_e") / chars))
    failed = (F.col("_c.n_words") < 50) | (100 * F.col("_c.n_repeat_words") > 50 * F.col("_c.n_words"))
    return rows.withColumn("stats", F.struct(
        "_c.n_words", "_c.word_chars", F.col("_s").alias("n_symbols"), F.col("_l.twice").alias("n_dup_lines"), "_c.n_repeat_words",
        failed.alias("base_failed"), F.array(*vector).alias("x"))).drop("_c", "_l", "_s", "_e")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def _dot(a: Column, at: Column, b: Column, other: Column | int, n: Column) -> Column:
    """Sum of the products of ``n`` elements of ``a`` from ``at`` and of ``b`` from ``other``."""
    return _sum(F.zip_with(F.slice(a, at + 1, n), F.slice(b, other + 1, n), lambda x, y: x * y))


#: Where each row of a lower triangle begins when its rows follow each other.
ROWS = [i * (i + 1) // 2 for i in range(len(STATISTICS))]


def _factor(covariance: Column) -> Column:
    """The Cholesky factor of a covariance; both are lower triangles, row by row.

    Loops over the elements, so that the expression stays short whatever the number of statistics.
    """
    places = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(ROWS[i]).alias("row"), F.lit(ROWS[j]).alias("above"))
                       for i in range(len(ROWS)) for j in range(i + 1)))

    def add(done: Column, p: Column) -> Column:
        rest = F.get(covariance, p["row"] + p["j"]) - _dot(done, p["row"], done, p["above"], p["j"])
        return F.concat(done, F.array(F.when(p["i"] == p["j"], F.sqrt(F.greatest(rest, F.lit(1e-9)))).otherwise(rest / F.get(done, p["above"] + p["j"]))))

    return F.aggregate(places, F.array().cast("array<double>"), add)


def _distance(x: Column, group: Column) -> Column:
    """Squared Mahalanobis distance by forward substitution with the group's Cholesky factor."""
    places = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(row).alias("row")) for i, row in enumerate(ROWS)))

    def add(solved: Column, p: Column) -> Column:
        rest = F.get(x, p["i"]) - F.get(group["centre"], p["i"]) - _dot(group["factor"], p["row"], solved, F.lit(0), p["i"])
        return F.concat(solved, F.array(rest / F.get(group["factor"], p["row"] + p["i"])))

    squares = F.aggregate(places, F.array().cast("array<double>"), add)
    return _sum(F.transform(squares, lambda y: y * y))


def _drawn(own: Column, n: Column, usual: Column) -> Column:
    """The centre ``own`` of ``n`` rows, drawn towards ``usual`` as if that were ``PRIOR_ROWS`` more."""
    return F.zip_with(own, usual, lambda x, y: (n * x + PRIOR_ROWS * y) / (n + PRIOR_ROWS))


def _medians(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*(
        F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(len(STATISTICS)))).alias("middle"))


def _estimate(rows: DataFrame, usual: DataFrame, widen: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance of ``x`` by ``lang, source``. Null vectors do not count."""
    k = range(len(STATISTICS))
    sums = rows.groupBy("lang", "source").agg(
        F.count("x").alias("n"), *(F.coalesce(F.avg(F.col("x")[i]), F.lit(0.0)).alias(f"m{i}") for i in k),
        *(F.coalesce(F.sum(F.col("x")[i] * F.col("x")[j]), F.lit(0.0)).alias(f"s{i}_{j}") for i in k for j in range(i + 1)))
    own = lambda i, j: (F.col(f"s{i}_{j}") - F.col("n") * F.col(f"m{i}") * F.col(f"m{j}")) * widen
    least = lambda i: (F.col("n") + PRIOR_ROWS) * LEAST_SPREAD[i] ** 2
    covariance = F.array(*((F.greatest(own(i, i), F.lit(0.0)) + least(i) if i == j else own(i, j)) / (F.col("n") + PRIOR_ROWS) for i in k for j in range(i + 1)))
    sums = sums.select("lang", "source", "n", F.array(*(f"m{i}" for i in k)).alias("centre"), covariance.alias("covariance"))
    return sums.join(usual, "lang").select("lang", "source", F.struct(
        _drawn(F.col("centre"), F.col("n"), F.col("usual")).alias("centre"), _factor(F.col("covariance")).alias("factor")).alias("group"))


def _sent(groups: DataFrame) -> DataFrame:
    """``groups`` for joins that leave the other side in place, if there are not too many of them to send."""
    return F.broadcast(groups) if groups.count() <= MOST_SENT else groups


def robust_groups(rows: DataFrame, steps: int = 3, share: float = 0.5) -> DataFrame:
    """``lang, source`` (nulls as ''), and ``group``, the estimate from the closest ``share`` of their rows."""
    rows = materialize(rows.where("NOT stats.base_failed").select(*_kind(), F.col("stats.x").alias("x")))
    everywhere = [x or 0.0 for x in rows.select(F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(len(STATISTICS))))).first()[0]]
    usual = _sent(materialize(_medians(rows, "lang").select("lang", _drawn(F.col("middle"), F.col("n"), F.array(*map(F.lit, everywhere))).alias("usual"))))
    unit = F.array(*(F.lit(LEAST_SPREAD[i] if i == j else 0.0) for i in range(len(STATISTICS)) for j in range(i + 1)))
    groups = _sent(materialize(_medians(rows, "lang", "source").join(usual, "lang").select(
        "lang", "source", F.struct(_drawn(F.col("middle"), F.col("n"), F.col("usual")).alias("centre"), unit.alias("factor")).alias("group"))))
    for _ in range(steps):
        apart = materialize(rows.join(groups, ["lang", "source"]).withColumn("d", _distance(F.col("x"), F.col("group"))).select("lang", "source", "x", "d"))
        near = _sent(materialize(apart.groupBy("lang", "source").agg(F.percentile_approx("d", share, 1000).alias("most"))))
        closest = apart.join(near, ["lang", "source"]).where("d <= most")
        # In a small group an outlier can be among the closest; it must not widen the group.
        groups = _sent(materialize(_estimate(closest.withColumn("x", F.when(F.col("d") <= LIMIT, F.col("x"))), usual, widen=WIDEN)))
    return groups


def _kind() -> list[Column]:
    return [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]


def judge(rows: DataFrame) -> DataFrame:
    """Add ``distance`` and ``kept`` to ``rows`` of ``with_statistics``, which should be stored.

    Needs ``lang`` and ``source``; nulls form a group of their own. A text fails outright
    with fewer than 50 words or when windows that repeat hold over half of them. The others
    are kept unless their distance is beyond ``LIMIT``. Null texts count as empty.
    """
    groups = _sent(robust_groups(rows).withColumnsRenamed({"lang": "_lang", "source": "_source"}))
    lang, source = _kind()
    rows = rows.join(groups, (lang == F.col("_lang")) & (source == F.col("_source")), "left").drop("_lang", "_source")
    distance = F.when(~F.col("stats.base_failed"), _distance(F.col("stats.x"), F.col("group")))
    return rows.withColumn("distance", distance).withColumn("kept", F.coalesce(F.col("distance") <= LIMIT, F.lit(False))).drop("group")
