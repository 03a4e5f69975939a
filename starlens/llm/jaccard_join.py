"""Exact Jaccard similarity join of texts on word shingles, with prefix filtering.

Equal texts are merged first and stored once. Shingles are then put into one order for all
texts, rare ones first, and each set's prefix (the part that two sets over the threshold
must share) is dealt out by shingle. Texts that meet at a shingle form a run.

Runs can be long where many texts are near copies of each other, so pairs are not formed
at once. First each text is compared only with its neighbour in the run, then with the likest
of the texts that its runs offer. What those links connect needs no further comparison; all pairs of
a run that are still in different groups, and pass the length, positional and suffix
filters, are compared afterwards. The groups are exactly those of all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.graph import components
from starlens.llm.storage import bucketed, stored
from starlens.llm.words import hash_words, mix, sets, shingles, slices
from starlens.sources.checkpoints import materialize

SLOTS_LOG2 = 20
#: Hash ranges of the suffix filter: so many that shingles of one set only seldom make up for those of another.
RANGES = 512
ENTRIES_PER_GROUP = 2_000_000
#: Gives each text's set as ascending, distinct 64-bit hashes.
Sets = Callable[[pa.Array], Iterator[np.ndarray]]


def word_shingles(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words; the whole sequence if it has fewer words."""
    return sets(*shingles(*hash_words(texts), width))


def _profile(batches: Iterator[pa.RecordBatch], of: Sets) -> Iterator[pa.RecordBatch]:
    """Per text its set size and, as bits, which hash ranges hold an odd number of the set; last, the task's shingle counts."""
    counts = np.zeros(1 << SLOTS_LOG2, np.uint32)
    schema = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("spread", pa.list_(pa.int64())), ("counts", pa.binary())])
    for batch in slices(batches):
        found = list(of(batch.column("text")))
        sizes = np.array([len(x) for x in found], np.int64)
        every = np.concatenate(found)
        counts += np.bincount((every >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
        rows = np.repeat(np.arange(len(found)), sizes) * RANGES + (every & np.uint64(RANGES - 1)).astype(np.int64)
        odd = np.packbits((np.bincount(rows, minlength=len(found) * RANGES) & 1).astype(np.uint8)).view(np.int64)
        spread = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * (RANGES // 64), odd)
        yield pa.record_batch([batch.column("node"), pa.array(sizes), spread, pa.nulls(len(found), pa.binary())], schema=schema)
    if counts.any():
        packed = pa.compress(counts.tobytes(), codec="zstd", asbytes=True)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, schema.field("spread").type),
                               pa.array([packed], pa.binary())], schema=schema)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 << SLOTS_LOG2, codec="zstd", asbytes=True), np.uint32)


def _ranks(profile: DataFrame) -> np.ndarray:
    """How common the shingles of each hash slot are, in 256 steps: 1 MB however large the corpus."""
    packed = profile.where("counts IS NOT NULL").select("counts").rdd.map(lambda row: _unpack(row[0]).astype(np.float32))
    total = packed.treeReduce(np.add, 3)
    return np.minimum(255, 6 * np.log2(1 + total)).astype(np.uint8)


def _prefixes(batches: Iterator[pa.RecordBatch], of: Sets, percent: int, groups: int, ranks) -> Iterator[pa.RecordBatch]:
    """Prefix shingles of each slice of texts, packed into one row for each group of shingles."""
    rank = ranks.value
    for batch in slices(batches):
        nodes = batch.column("node").to_numpy()
        keys, owners, places, sizes = [], [], [], []
        for i, found in enumerate(of(batch.column("text"))):
            if n := len(found):
                order = (rank[(found >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found & np.uint64((1 << 56) - 1))
                order.sort()
                length = n - -(-percent * n // 100) + 1
                keys.append(order[:length])
                owners.append(np.full(length, i))
                places.append(np.arange(length))
                sizes.append(n)
            else:
                sizes.append(0)
        if not keys:
            continue
        keys, owners, places = np.concatenate(keys), np.concatenate(owners), np.concatenate(places)
        sizes = np.array(sizes)
        spread = mix(keys)
        group = ((spread >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(groups + 1))
        out = {"part": [], "keys": [], "nodes": [], "sizes": [], "places": []}
        for part in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[part]:bounds[part + 1]]
            out["part"].append(part)
            out["keys"].append(spread[own].astype(np.uint32).tobytes())
            out["nodes"].append(nodes[owners[own]].tobytes())
            out["sizes"].append(sizes[owners[own]].astype(np.uint32).tobytes())
            out["places"].append(places[own].astype(np.uint32).tobytes())
        yield pa.record_batch([pa.array(out["part"], pa.int32()), *(pa.array(out[k], pa.binary()) for k in ("keys", "nodes", "sizes", "places"))], names=list(out))


def _need(x, y, percent: int):
    """The smallest overlap of sets of these sizes that reaches ``percent``."""
    return -(-percent * (x + y) // (100 + percent))


def _indexed(size, place, percent: int):
    """Whether a set's shingle at this place can be the first it shares with a set as large or larger."""
    return place < size - _need(size, size, percent) + 1


def _runs(table: pa.Table, percent: int) -> pa.Table:
    """The texts that meet at each shingle of a group, by size, each with the neighbour to compare it with.

    Keys are 32 bits within the group; a chance meeting only adds a comparison.
    """
    names = ["run", "node", "size", "place", "near"]
    empty = pa.table({k: pa.array([], pa.int64()) for k in names})
    unpack = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).astype(np.int64)
    key = unpack("keys", np.uint32)
    ordered = np.sort(key)
    own = np.flatnonzero(np.isin(key, ordered[1:][ordered[1:] == ordered[:-1]]))
    if not len(own):
        return empty
    key, node, size, place = key[own], unpack("nodes", np.int64)[own], unpack("sizes", np.uint32)[own], unpack("places", np.uint32)[own]
    order = np.lexsort((node, size, key))
    key, node, size, place = key[order], node[order], size[order], place[order]

    def starts(k):
        return np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))

    low = _indexed(size, place, percent)
    begin = starts(key)
    lengths = np.diff(np.append(begin, len(key)))
    below = np.cumsum(low) - low
    useful = low | (below > np.repeat(below[begin], lengths))
    key, node, size, place, low = key[useful], node[useful], size[useful], place[useful], low[useful]
    if not len(key):
        return empty
    begin = starts(key)
    lengths = np.diff(np.append(begin, len(key)))
    # Of runs with the same texts, the one whose shingle comes first in the order decides for all.
    same = np.add.reduceat(mix(node.astype(np.uint64)), begin)
    order = np.lexsort((place[begin], lengths, same))
    first = np.ones(len(order), bool)
    first[1:] = (same[order][1:] != same[order][:-1]) | (lengths[order][1:] != lengths[order][:-1])
    chosen = np.zeros(len(order), bool)
    chosen[order[first]] = True
    keep = np.repeat(chosen & (lengths > 1), lengths)
    key, node, size, place, low = key[keep], node[keep], size[keep], place[keep], low[keep]
    if not len(key):
        return empty
    near = np.full(len(key), -1)
    x, y = slice(0, -1), slice(1, None)
    fits = ((key[x] == key[y]) & low[x] & (100 * size[x] >= percent * size[y])
            & (1 + np.minimum(size[x] - place[x], size[y] - place[y]) - 1 >= _need(size[x], size[y], percent)))
    near[1:][fits] = np.flatnonzero(fits)
    near = np.where(near >= 0, node[near], node)
    run = (int(table.column("part")[0].as_py()) << 32) | key
    return pa.table([run, node, size, place, near], names=names)


def _check(batches: Iterator[pa.RecordBatch], of: Sets, percent: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(iter([whole]), "text"):
            one = list(of(batch.column("text")))
            other = list(of(batch.column("other")))
            linked = np.zeros(len(one), bool)
            for i, (a, b) in enumerate(zip(one, other, strict=True)):
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked[i] = 100 * shared >= percent * (len(both) - shared)
            yield pa.record_batch([batch.column("u"), batch.column("v")], names=["u", "v"]).filter(pa.array(linked))


def _apart(spread: str, other: str) -> Column:
    """In how many hash ranges two sets differ for sure: no more than the shingles that only one of them has."""
    return sum((F.bit_count(F.col(spread)[i].bitwiseXOR(F.col(other)[i])) for i in range(RANGES // 64)), F.lit(0))


def _can_link(spread: str, n: str, other: str, m: str, percent: int) -> Column:
    """The suffix filter: whether two sets spread over hash ranges alike enough to reach ``percent``."""
    return _apart(spread, other) * (100 + percent) <= (F.col(n) + F.col(m)) * (100 - percent)


def _links(pairs: DataFrame, texts: DataFrame, of: Sets, percent: int) -> DataFrame:
    """The pairs (``u, v``) whose whole sets reach the threshold."""
    rows = (pairs.join(texts.select(F.col("node").alias("u"), "text"), "u")
            .join(texts.select(F.col("node").alias("v"), F.col("text").alias("other")), "v"))
    return rows.mapInArrow(partial(_check, of=of, percent=percent), "u long, v long")


def similar_groups(documents: DataFrame, percent: int = 75, of: Sets = word_shingles) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` / 100 or more on word shingles.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per input row:
    ``doc_id, n_shingles, component_id``, the smallest doc_id reachable over links. Two
    texts link when 100 * shared >= percent * united distinct shingles. A text with fewer
    than five words is one shingle; ``of`` may give other sets of a text. Null, empty and blank texts have no shingles, link
    with nothing and are their own component. Repeated doc_ids are separate rows; rows
    without a doc_id take part, and only a group of such rows has a null component. An
    empty table gives an empty result.

    Texts are known by a 64-bit hash of their bytes.
    """
    named, labels = _labelled(documents, percent, of)
    least = labels.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = labels.select("node", "n", "root").join(least, "root")
    return named.select("doc_id", "node").join(labels, "node").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame, percent: int = 75, of: Sets = word_shingles) -> DataFrame:
    """``documents`` with one row left of each group of ``similar_groups``: that of the smallest doc_id, then text hash.

    Rows without words belong to no group and stay.
    """
    named, labels = _labelled(documents, percent, of)
    rows = named.select("doc_id", "node").join(labels.select("node", "n", "root"), "node")
    chosen = rows.where("n > 0").groupBy("root").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "node")).alias("row"))
    chosen = chosen.select("row.*")
    blank = F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    named = documents.where(~blank).select(F.struct("*").alias("document"), F.xxhash64("text").alias("node"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"))
    kept = named.join(chosen, ["id", "node"], "left_semi").dropDuplicates(["id", "node"])
    return kept.select("document.*").union(documents.where(blank))


def _labelled(documents: DataFrame, percent: int, of: Sets) -> tuple[DataFrame, DataFrame]:
    """``doc_id, node, text`` of all rows, and for each distinct text its set size and group ``root``."""
    spark = documents.sparkSession
    named = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), "text")
    unique = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("text", ignorenulls=True).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with bucketed(unique, "node", buckets) as texts:
        profile = stored(texts.select("node", "text").mapInArrow(
            partial(_profile, of=of), "node long, n long, spread array<bigint>, counts binary"))
        total = profile.agg(F.sum("n")).first()[0]
        if not total:
            groups = spark.createDataFrame([], "node long, root long")
        else:
            groups = _groups(texts, profile, of, percent, 1 + total * (100 - percent) // 100 // ENTRIES_PER_GROUP)
        labels = materialize(
            texts.select("node", "doc_id").join(profile.where("node IS NOT NULL").select("node", "n"), "node")
            .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    return named, labels


def _mixed(runs: DataFrame, groups: DataFrame) -> DataFrame:
    """The runs whose texts are not yet in one group, with each text's group so far."""
    runs = runs.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    run = Window.partitionBy("run")
    ends = {"low": F.min("root").over(run), "high": F.max("root").over(run)}
    return materialize(runs.withColumns(ends).where("low <> high").drop("low", "high"))


def _picked(met: DataFrame, *order: Column) -> DataFrame:
    """Two of the texts ``near`` that every ``node`` meets, the first by ``order`` and one by hash, as pairs ``u, v``.

    However many copies of a text there are, their number of comparisons follows that of the texts.
    """
    one = F.struct(*order, F.xxhash64("node", "near").alias("h"), "near")
    first = met.groupBy("node").agg(F.min(one).alias("a"), F.min(F.struct(F.xxhash64("near", "node").alias("h"), "near")).alias("b"))
    near = first.select("node", F.explode(F.array("a.near", "b.near")).alias("near"))
    return near.select(F.least("node", "near").alias("u"), F.greatest("node", "near").alias("v")).distinct()


def _proposals(left: DataFrame, turn: int, percent: int) -> DataFrame:
    """A few pairs for each text that a run holds with texts of another group: the likest text met, and one picked by hash.

    Each run offers one of its texts to all others, so a turn costs a row for each text and
    run. Near copies link to most of each other, so few turns join what belongs together.
    """
    offer = F.min(F.struct(F.xxhash64("run", "node", F.lit(turn)).alias("h"), "node", "root", "size", "spread")).over(Window.partitionBy("run"))
    met = left.withColumn("offer", offer).where("root <> offer.root").where(_can_link("spread", "size", "offer.spread", "offer.size", percent))
    return _picked(met.select("node", F.col("offer.node").alias("near"), _apart("spread", "offer.spread").alias("apart")), F.col("apart"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that ``links`` make of earlier ones; each text's link to its root stands for its older links."""
    return components(groups.select(F.col("node").alias("u"), F.col("root").alias("v")).union(links))


def _groups(texts: DataFrame, profile: DataFrame, of: Sets, percent: int, parts: int) -> DataFrame:
    ranks = texts.sparkSession.sparkContext.broadcast(_ranks(profile))
    packed = texts.select("node", "text").mapInArrow(
        partial(_prefixes, of=of, percent=percent, groups=max(parts, 12), ranks=ranks),
        "part int, keys binary, nodes binary, sizes binary, places binary")
    runs = stored(packed.groupBy("part").applyInArrow(
        lambda table: _runs(table, percent), "run long, node long, size long, place long, near long"))
    sizes = profile.where("node IS NOT NULL").select("node", "n", "spread")
    pairs = _picked(runs.where("near <> node").select("node", "near"))
    pairs = (pairs.join(sizes.withColumnRenamed("node", "u"), "u")
             .join(sizes.select(F.col("node").alias("v"), F.col("n").alias("m"), F.col("spread").alias("other")), "v")
             .where(_can_link("spread", "n", "other", "m", percent)).select("u", "v"))
    tried = materialize(pairs)
    compared, groups = tried.count(), components(materialize(_links(tried, texts, of, percent)))
    # Texts bring their spread along, so that a pair the suffix filter rules out is never formed.
    left = _mixed(runs.drop("near").join(sizes.select("node", "spread"), "node"), groups)
    for turn in count():
        near = materialize(_proposals(left, turn, percent).join(tried, ["u", "v"], "left_anti"))
        found = materialize(_links(near, texts, of, percent))
        tried, links, compared = tried.union(near), found.count(), compared + near.count()
        if links:
            groups = _joined(groups, found)
            left = _mixed(left.drop("root"), groups)
        if links * 20 <= compared:  # few links are left to find: compare all that can have one
            break
    x, y = left.alias("x"), left.alias("y")
    need = F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent))
    # The size of a set's own overlap with an equal one, as _indexed has it.
    prefix = F.col("x.size") - F.ceil(F.col("x.size") * (2 * percent) / (100 + percent)) + 1
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    meet = ((F.col("x.run") == F.col("y.run")) & (F.col("x.root") != F.col("y.root"))
            & (F.struct("x.size", "x.node") < F.struct("y.size", "y.node"))
            & (F.col("x.size") * 100 >= F.col("y.size") * percent) & (F.col("x.place") < prefix) & (rest >= need)
            & _can_link("x.spread", "x.size", "y.spread", "y.size", percent))
    more = x.join(y, meet).select(F.least("x.node", "y.node").alias("u"), F.greatest("x.node", "y.node").alias("v")).distinct()
    found = materialize(_links(more.join(tried, ["u", "v"], "left_anti"), texts, of, percent))
    return _joined(groups, found) if found.head(1) else groups
