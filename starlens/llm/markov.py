"""A hidden Markov language model of words, trained and applied on Spark.

The model runs over symbols: every word that makes up at least 1 / 50,000 of the training
tokens is one (so there are at most 50,000), rarer words share a symbol for each last byte,
and each text closes with an end symbol. Baum-Welch passes over all training texts sum the
expected counts of states, moves and symbols; the scaled forward recursion gives a whole
text's likelihood. A rare word's symbol is followed by the word's own share of it, with
discounted counts that leave room for words never seen, counted as one word per symbol.

Rare words' corpus counts never meet in one place: their occurrences are dealt out by word,
counted there, and only sums for each text return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.storage import stored
from starlens.llm.words import slices, words_and_ends

FREQUENT = 50_000
TAILS = 256
PASSAGE = 256
ENTRIES_PER_GROUP = 2_000_000


@dataclass
class Symbols:
    words: np.ndarray  # hashes of the frequent words, ascending
    counts: np.ndarray  # their training counts
    n_texts: int
    n_tokens: int  # with one end for each text
    n_words: int  # distinct, with the end
    rare_tokens: np.ndarray  # by last byte
    rare_words: np.ndarray
    discount: float

    @property
    def end(self) -> int:
        return len(self.words) + TAILS

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, symbols and text offsets of all words."""
        hashes, offsets, tails = words_and_ends(texts)
        symbols = len(self.words) + tails.astype(np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            symbols = np.where(self.words[at] == hashes, at, symbols)
        return hashes, symbols, offsets


@dataclass
class Model:
    start: np.ndarray  # by state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # by symbol, state


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's word counts, in parts of bounded size."""
    def packed(parts):
        words, tails, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(words)
        words, tails, counts = words[order], tails[order], counts[order]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        return words[first], tails[first], np.add.reduceat(counts, first)

    def rows(kept):
        return pa.record_batch([kept[0].view(np.int64), kept[1].astype(np.int32), kept[2]], names=["word", "tail", "n"])

    parts = []
    for batch in slices(batches):
        words, _, tails = words_and_ends(batch.column("text"))
        if len(words):
            parts.append(packed([(words, tails, np.ones(len(words), np.int64))]))
        if sum(len(x[0]) for x in parts) > 1_000_000:
            parts = [packed(parts)]
            if len(parts[0][0]) > 700_000:
                yield rows(parts.pop())
    if parts:
        yield rows(packed(parts))


def find_symbols(texts: DataFrame) -> Symbols:
    """Count all words of ``text`` and choose the symbols."""
    counts = stored(texts.select("text").mapInArrow(_count, "word long, tail int, n long")
                    .groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n")))
    n_texts = texts.count()
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    least = max(2, total / FREQUENT)
    rows = np.array(counts.where(F.col("n") >= least).select("word", "n").collect(), np.int64).reshape(-1, 2)
    words = rows[:, 0].view(np.uint64) if len(rows) else np.empty(0, np.uint64)
    order = np.argsort(words)
    rare = counts.where(F.col("n") < least).groupBy("tail").agg(F.sum("n"), F.count("*")).collect()
    tokens, types = np.zeros(TAILS), np.zeros(TAILS)
    for tail, n, k in rare:
        tokens[tail], types[tail] = n, k
    return Symbols(np.ascontiguousarray(words[order]), rows[order, 1], n_texts, total + n_texts, distinct + 1, tokens, types,
                   min(0.95, max(0.05, once / max(1, once + 2 * twice))))


def _initial(symbols: Symbols, states: int) -> Model:
    """States that differ only by chance: each leans towards its own random choice of symbols."""
    random = np.random.default_rng(7)
    share = np.concatenate([symbols.counts, symbols.rare_tokens, [symbols.n_texts]]) + 0.5
    emit = share[:, None] * random.gamma(1.0, 1.0, (len(share), states))
    move = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _lockstep(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and for each step how many are that long."""
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths[order[0]])
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")


def forward(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray | None = None, keep: bool = False):
    """Natural-log likelihood of each symbol sequence by the scaled forward recursion.

    All sequences advance together, a step at a time. ``first`` gives each one's chances of
    states to begin with, if not those of a text. With ``keep``, also what ``_expect`` needs:
    the scaled state weights, scales and symbol positions of every step.
    """
    order, active = _lockstep(lengths)
    starts, total, steps = starts[order], np.zeros(len(order)), []
    weights = None
    for t, n in enumerate(active.tolist()):
        at = starts[:n] + t
        if weights is None:
            weights = np.broadcast_to(model.start, (n, len(model.start))) if first is None else first[order]
        else:
            weights = weights[:n] @ model.move
        weights = weights * model.emit[symbols[at]]
        scale = weights.sum(axis=1)
        weights /= scale[:, None]
        total[:n] += np.log(scale)
        if keep:
            steps.append((weights, scale, at))
    out = np.empty(len(order))
    out[order] = total
    return (out, steps) if keep else out


def _encode(batches: Iterator[pa.RecordBatch], symbols) -> Iterator[pa.RecordBatch]:
    """The symbols of each slice of texts, each text closed by its end, and where the texts end."""
    symbols = symbols.value
    for batch in slices(batches):
        _, found, offsets = symbols.read(batch.column("text"))
        found = np.insert(found, offsets[1:], symbols.end).astype(np.uint16)
        ends = offsets[1:] + np.arange(1, len(offsets))
        yield pa.record_batch([pa.array([found.tobytes()], pa.binary()), pa.array([ends.astype(np.int64).tobytes()], pa.binary())], names=["symbols", "ends"])


def _usual_states(move: np.ndarray) -> np.ndarray:
    """Chances of the states at any place far from the start of a text."""
    return np.linalg.matrix_power(move, 1 << 10)[0]


def _expect(batches: Iterator[pa.RecordBatch], n_symbols: int, model) -> Iterator[pa.RecordBatch]:
    """One row: the task's expected counts of starts, moves and symbols, and its log likelihood."""
    model = model.value
    usual = _usual_states(model.move).astype(np.float32)
    # Half the precision is enough for counts, as every step is scaled anew.
    model = Model(*(x.astype(np.float32) for x in (model.start, model.move, model.emit)))
    states = len(model.start)
    start, move, emit, likelihood = np.zeros(states), np.zeros((states, states)), np.zeros((n_symbols, states)), 0.0
    for batch in batches:
        for symbols, ends in zip(batch.column("symbols"), batch.column("ends"), strict=True):
            found, ends = np.frombuffer(symbols.as_buffer(), np.uint16).astype(np.int64), np.frombuffer(ends.as_buffer(), np.int64)
            lengths = np.diff(np.append(0, ends))
            cuts = -(-lengths // PASSAGE)
            place = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            starts = np.repeat(ends - lengths, cuts) + place * PASSAGE
            lengths = np.minimum(np.repeat(ends, cuts) - starts, PASSAGE)
            first = np.where((place == 0)[:, None], model.start, usual)
            score, steps = forward(model, found, starts, lengths, first, keep=True)
            likelihood += score.sum()
            ahead, posterior = None, np.empty((len(found), states), np.float32)
            for t in range(len(steps) - 1, -1, -1):
                weights, _, at = steps[t]
                back = np.ones_like(weights)
                if ahead is not None:
                    n = len(ahead)
                    back[:n] = ahead @ model.move.T
                    move += model.move * (weights[:n].T @ ahead)
                posterior[at] = weights * back
                if t:
                    ahead = model.emit[found[at]] * back / steps[t][1][:, None]
            start += posterior[starts[place == 0]].sum(axis=0)
            for k in range(states):
                emit[:, k] += np.bincount(found, posterior[:, k], len(emit))
    yield pa.record_batch([pa.array([np.concatenate([start, move.ravel(), emit.ravel(), [likelihood]]).astype(np.float32).tobytes()], pa.binary())], names=["sums"])


def _learn(encoded: DataFrame, n_symbols: int, model: Model) -> tuple[Model, float]:
    """One Baum-Welch pass over all texts; also their log likelihood before it."""
    context = encoded.sparkSession.sparkContext
    sums = encoded.mapInArrow(partial(_expect, n_symbols=n_symbols, model=context.broadcast(model)), "sums binary")
    sums = sums.rdd.map(lambda row: np.frombuffer(row[0], np.float32).astype(np.float64)).treeReduce(np.add, 3)
    states = len(model.start)
    start, move, emit = np.split(sums[:-1], [states, states + states * states])
    move, emit = move.reshape(states, states) + 1, emit.reshape(-1, states)
    share = emit.sum(axis=1) + 0.01
    emit = emit + 20 * (share / share.sum())[:, None]
    return Model((start + 1) / (start + 1).sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)), float(sums[-1])


def train(texts: DataFrame, symbols: Symbols, states: int = 8, passes: int = 12, gain: float = 5e-4) -> Model:
    """Baum-Welch: passes over all of ``text`` until one gains less than ``gain`` of the log likelihood, ``passes`` at most.

    Texts are turned into symbols once. Those over 256 tokens are trained in passages of as
    many; later passages begin with the usual chances of states and count as no start.
    """
    shared, model, before = texts.sparkSession.sparkContext.broadcast(symbols), _initial(symbols, states), -np.inf
    if not symbols.n_texts:
        return model
    encoded = stored(texts.select("text").mapInArrow(partial(_encode, symbols=shared), "symbols binary, ends binary"))
    for _ in range(passes):
        model, likelihood = _learn(encoded, symbols.end + 1, model)
        if likelihood - before < gain * abs(likelihood):
            break
        before = likelihood
    return model


def _score(batches: Iterator[pa.RecordBatch], symbols, model, groups: int) -> Iterator[pa.RecordBatch]:
    """For each slice of texts a row of what is known here, and a row of rare words for each group."""
    symbols, model = symbols.value, model.value
    part = TaskContext.get().partitionId() << 32
    whole = symbols.n_tokens + symbols.n_words + 1
    for k, batch in enumerate(slices(batches)):
        hashes, found, offsets = symbols.read(batch.column("text"))
        texts = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        frequent = found < len(symbols.words)
        base = np.bincount(texts[frequent], np.log10((symbols.counts[found[frequent]] + 1) / whole), batch.num_rows)
        base += np.log10((symbols.n_texts + 1) / whole)
        known = np.bincount(texts[frequent], minlength=batch.num_rows) + (symbols.n_texts > 0)
        sequence = np.insert(found, offsets[1:], symbols.end)
        starts = offsets[:-1] + np.arange(batch.num_rows)
        score = forward(model, sequence, starts, np.diff(offsets) + 1) / np.log(10)
        rows = {"slice": [part + k], "part": [-1], "doc_ids": [batch.column("doc_id").to_pylist()], "held_out": [batch.column("held_out").to_pylist()],
                "tokens": [np.diff(offsets) + 1], "words": [None], "texts": [None], "tails": [None],
                "sums": [np.stack([score, base, known]).astype(np.float64).tobytes()]}
        own = np.flatnonzero(~frequent)
        group = (hashes[own] % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        own, bounds = own[order], np.searchsorted(group[order], np.arange(groups + 1))
        held = np.array(rows["held_out"][0], bool)
        for g in np.flatnonzero(np.diff(bounds)).tolist():
            here = own[bounds[g]:bounds[g + 1]]
            for name, value in (("slice", part + k), ("part", g), ("doc_ids", None), ("held_out", None), ("tokens", None),
                                ("words", hashes[here].tobytes()), ("texts", (texts[here] * 2 + held[texts[here]]).astype(np.int32).tobytes()),
                                ("tails", (found[here] - len(symbols.words)).astype(np.uint8).tobytes()), ("sums", None)):
                rows[name].append(value)
        yield pa.record_batch([pa.array(rows[x.name], x.type) for x in SCORED], schema=SCORED)


SCORED = pa.schema([("slice", pa.int64()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                    ("tokens", pa.list_(pa.int64())), ("words", pa.binary()), ("texts", pa.binary()), ("tails", pa.binary()), ("sums", pa.binary())])


def _weigh(table: pa.Table, symbols) -> pa.Table:
    """Count a group's rare words in the training texts, and sum for each slice's texts what they add."""
    symbols = symbols.value
    take = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    texts, tails = take("texts", np.int32), np.concatenate(take("tails", np.uint8))
    _, words = np.unique(np.concatenate(take("words", np.uint64)), return_inverse=True)
    counts = np.bincount(words, (np.concatenate(texts) & 1) == 0)[words]
    seen = counts > 0
    mass = np.where(seen, counts - symbols.discount, symbols.discount * np.maximum(1, symbols.rare_words[tails]))
    score = np.log10(mass / (symbols.rare_tokens[tails] + (symbols.rare_words[tails] == 0)))
    base = np.log10((counts + 1) / (symbols.n_tokens + symbols.n_words + 1))
    sums, at = [], 0
    for own in texts:
        here = slice(at, at := at + len(own))
        own = own >> 1
        sums.append(np.stack([np.bincount(own, x[here]) for x in (score, base, seen)]).tobytes())
    return pa.table([table.column("slice"), pa.array(sums, pa.binary())], names=["slice", "sums"])


def _merge(table: pa.Table) -> pa.Table:
    """Add up a slice's sums for its texts: one row each."""
    rows = table.to_pylist()
    head = next(x for x in rows if x["doc_ids"] is not None)
    total = np.zeros((3, len(head["doc_ids"])))
    for x in rows:
        sums = np.frombuffer(x["sums"]).reshape(3, -1)
        total[:, :sums.shape[1]] += sums
    return pa.table([pa.array(head["doc_ids"], pa.int64()), pa.array(head["held_out"], pa.bool_()), pa.array(head["tokens"], pa.int64()),
                     pa.array(total[2].round().astype(np.int64)), pa.array(total[1]), pa.array(total[0])],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_documents(documents: DataFrame, held_out, states: int = 8) -> DataFrame:
    """Train on the rows of ``doc_id, text`` that ``held_out`` (a boolean column) leaves, and score all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each
    input row. Tokens are a text's words, A-Z as a-z, and one end; ``n_known`` of them occur
    in the training texts. ``base_score`` is the log10 probability by single token counts with one
    added, ``score`` that by the hidden Markov model. Null texts count as empty, a null
    ``held_out`` as false. With no training text every token is unknown. Rows of one doc_id
    are scored each. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = documents.where("NOT held_out")
    symbols = find_symbols(texts)
    model = spark.sparkContext.broadcast(train(texts, symbols, states))
    shared = spark.sparkContext.broadcast(symbols)
    groups = 1 + int(1.5 * symbols.rare_tokens.sum()) // ENTRIES_PER_GROUP
    columns = ("slice long, part int, doc_ids array<long>, held_out array<boolean>, tokens array<long>, "
               "words binary, texts binary, tails binary, sums binary")
    parts = stored(documents.mapInArrow(partial(_score, symbols=shared, model=model, groups=max(12, groups)), columns))
    rare = parts.where("part >= 0").select("slice", "part", "words", "texts", "tails").groupBy("part").applyInArrow(
        lambda table: _weigh(table, shared), "slice long, sums binary")
    sums = parts.where("part < 0").select("slice", "doc_ids", "held_out", "tokens", "sums").unionByName(rare, allowMissingColumns=True)
    return sums.groupBy("slice").applyInArrow(
        lambda table: _merge(table), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    ).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(symbols.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
