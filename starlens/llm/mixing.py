"""Document rates that mix a corpus to target weights of its domains.

A document need not belong to one domain. Words of labelled texts give every document a
probability of each domain (naive Bayes on the distinct words that tell domains apart).
Some kinds of text, such as insults, occur in any language and show in a few words only, so
each such word counts by itself and the ordinary ones around it do not.
Least squares then finds, for every document, how often to take it, so that the domains'
expected tokens match the targets and rates stay near one. Each step of the projected
gradient sums a few numbers over all documents. Everything is built from Spark SQL
functions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.storage import stored

WORDS = r"[\x20\x09-\x0D.,;:!?]+"

#: Tokens of the mixture beyond what its shortest domain needs, so that rounding seldom drops a document.
SPARE = 1.05
#: Standard errors by which a word's share of marked texts must stand out to count in full.
SURE = 5


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), WORDS, -1))


def learn_domains(labelled: DataFrame, domains: list[str], marked: list[str], most_words: int = 500) -> tuple[DataFrame, list[float]]:
    """``word, weights, marks`` and each domain's weight for a text without such words.

    ``labelled`` has ``text, domain``. ``weights`` tell by a word's presence which of
    ``domains`` a text belongs to, for the ``most_words`` words of each that set it apart most.
    ``marks`` tell of each of ``marked``, kinds of text that any domain can hold, how much a word
    gives it away: nothing for words as frequent elsewhere, however many a long text has.
    """
    rows = labelled.where(F.col("domain").isin(domains + marked)).select("domain", _words(F.col("text")).alias("words"))
    rows = stored(rows)
    totals = {r[0]: r[1] for r in rows.groupBy("domain").count().collect()}
    sizes, everyone = [totals.get(d, 0) for d in domains], max(1, sum(totals.values()))
    columns = {f"n{i}": F.count_if(F.col("domain") == d) for i, d in enumerate(domains)} | {f"k{i}": F.count_if(F.col("domain") == d) for i, d in enumerate(marked)}
    counts = rows.select("domain", F.explode("words").alias("word")).where("word <> ''").groupBy("word").agg(
        F.count("*").alias("n"), *(c.alias(name) for name, c in columns.items()))
    # A domain without the word keeps a share of its presence elsewhere, so one word is never proof.
    common = sum((F.col(f"n{i}") for i in range(len(domains))), F.lit(0)) / max(1, sum(sizes))
    share = [(F.col(f"n{i}") + common * 2 + 0.01) / (size + 2.02) for i, size in enumerate(sizes)]
    average = sum((F.log(x) for x in share), F.lit(0.0)) / len(domains)
    weights = F.array(*(F.log(x) - average for x in share))
    # The share of marked texts among those with the word, at the least, beyond that among all texts.
    marks = []
    for i, d in enumerate(marked):
        usual, p = totals.get(d, 0) / everyone, F.col(f"k{i}") / F.col("n")
        least = (p + SURE**2 / (2 * F.col("n")) - SURE * F.sqrt(p * (1 - p) / F.col("n") + SURE**2 / (4 * F.col("n") ** 2))) / (1 + SURE**2 / F.col("n"))
        marks.append(-F.log(1 - F.greatest(F.lit(0.0), (least - usual) / (1 - min(usual, 0.99)))))
    tells = [(F.log(x) - average) * x for x in share] + [m * F.col(f"k{i}") for i, m in enumerate(marks)]
    counts = stored(counts.where("n >= 3").select("word", weights.alias("weights"), F.array(*marks).cast("array<double>").alias("marks"), *(x.alias(f"t{i}") for i, x in enumerate(tells))))
    best = [counts.orderBy(F.desc(f"t{i}"), "word").limit(most_words).select("word", "weights", "marks") for i in range(len(tells))]
    words = reduce(DataFrame.union, best).dropDuplicates(["word"])
    prior = np.log((np.array(sizes) + 1) / (sum(sizes) + len(domains)))
    return stored(words), prior.tolist()


def with_domains(documents: DataFrame, words: DataFrame, prior: list[float], marked: int) -> DataFrame:
    """``key, tokens, chances`` for each row of ``key, text``: whole-text tokens and the chance of each domain, then of each mark.

    Chances add up to one: a text that is marked for sure has none left for its domain.
    """
    texts = documents.select("key", F.monotonically_increasing_id().alias("row"), F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", -1), "")).cast("long").alias("tokens"),
                             _words(F.col("text")).alias("words"))
    texts = texts.select("key", "row", "tokens", F.explode("words").alias("word"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    sums = texts.join(F.broadcast(words), "word", "left").groupBy("row").agg(
        F.first("key").alias("key"), F.first("tokens").alias("tokens"), *(total(F.col("weights")[i]).alias(f"s{i}") for i in range(len(prior))),
        *(total(F.col("marks")[i]).alias(f"m{i}") for i in range(marked)))
    score = [F.col(f"s{i}") + x for i, x in enumerate(prior)]
    most = F.greatest(*score) if len(score) > 1 else score[0]
    parts = [F.exp(x - most) for x in score]
    whole = sum(parts, F.lit(0.0))
    left, marks = F.lit(1.0), []
    for i in range(marked):
        marks.append(left * (1 - F.exp(-F.col(f"m{i}"))))
        left = left * F.exp(-F.col(f"m{i}"))
    return sums.select("key", "tokens", F.array(*(left * p / whole for p in parts), *marks).alias("chances"))


def fit_rates(rows: DataFrame, weights: list[float], steps: int = 12) -> Column:
    """The rate of each row of ``tokens, chances``, as a column of them.

    Minimises the squared gap between the domains' expected tokens and their targets, with
    rates of zero or more that start at one. The whole mixture has as many tokens as the
    domain that lasts shortest allows without leaving any of it out; a domain with weight 0
    goes. Steps are scaled by the domains' shared tokens, so a few suffice.
    """
    k, chances, tokens = range(len(weights)), F.col("chances"), F.col("tokens")
    moves: list[list[float]] = []

    def rate() -> Column:
        value = F.lit(1.0)
        for move in moves:
            value = F.greatest(F.lit(0.0), value + sum((chances[i] * float(move[i]) for i in k), F.lit(0.0)))
        return value

    share = np.array(weights, float) / sum(weights)
    there = np.array(rows.agg(*(F.coalesce(F.sum(chances[i] * tokens), F.lit(0.0)) for i in k)).first(), float)
    wanted = SPARE * share * max((there[i] / share[i] for i in k if share[i] > 0), default=0.0)
    for _ in range(steps):
        r = rate()
        sums = rows.withColumn("r", r).agg(
            *(F.coalesce(F.sum(chances[i] * tokens * F.col("r")), F.lit(0.0)) for i in k),
            *(F.coalesce(F.sum(F.when(F.col("r") > 0, chances[i] * chances[j] * tokens)), F.lit(0.0)) for i in k for j in k)).first()
        now, shared = np.array(sums[:len(weights)], float), np.array(sums[len(weights):], float).reshape(len(weights), -1)
        gap = wanted - now
        if np.abs(gap).sum() <= 1e-4 * max(1.0, wanted.sum()):
            break
        moves.append(np.linalg.solve(shared + np.eye(len(weights)) * (1 + 1e-6 * np.trace(shared)), gap).tolist())
    return rate()


def copies(rate: Column, key: Column) -> Column:
    """How often to take a document: its rate, rounded up or down by a hash of ``key`` so that rates hold on average."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + chance).cast("int")


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], marked: tuple[str, ...] = ()) -> DataFrame:
    """``key, tokens, chances, rate, copies`` for each row of ``documents`` (``key, text``).

    ``labelled`` has ``text, domain``; ``targets`` the share of tokens wanted of each domain.
    Those named in ``marked`` come last and are kinds of text that single words give away in any
    domain. ``chances`` follows the order of ``targets``. Null and empty texts have no tokens and
    the labels' own shares as chances. Rows of one key get the same rounding. Without labelled
    rows all documents are alike; an empty table gives an empty result.
    """
    domains = [d for d in targets if d not in marked]
    if list(targets) != domains + list(marked):
        raise ValueError("marked domains must be the last targets, in their order")
    words, prior = learn_domains(labelled, domains, list(marked))
    rows = stored(with_domains(documents, words, prior, len(marked)))
    rows = rows.withColumn("rate", fit_rates(rows, list(targets.values())))
    return rows.withColumn("copies", copies(F.col("rate"), F.col("key")))
