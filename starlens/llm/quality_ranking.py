"""A quality score learned from preferences between pairs of labelled texts.

Each labelled pair of a good and a poor text is a preference. A linear score of a text's
features is fitted so that the logistic function of two texts' score difference gives the
chance that the first is preferred (the Bradley-Terry model). The cut between good and poor
lies at the quantile of the scores that is the share of poor labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from starlens.llm.words import hash_words, in_slices, shingles

FEATURES = ("words", "word_length", "repeated_words", "repeated_windows", "doubled_words", "symbols",
            "exclamations", "capitals", "digits", "marks", "lines")
_KINDS = np.zeros((6, 256), bool)
for _row, _test in enumerate((lambda c: c in "#*$%&|<>", lambda c: c == "!", str.isupper, str.isdigit, lambda c: c in ".,;:?()-'\"/_", lambda c: c == "\n")):
    _KINDS[_row, :128] = [_test(chr(c)) for c in range(128)]


def _repeated(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each text's values equal another one before them."""
    out = np.zeros(len(offsets) - 1)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if b - a > 1:
            part = np.sort(values[a:b])
            out[i] = (part[1:] == part[:-1]).sum()
    return out


@arrow_udf(ArrayType(DoubleType()))
def features(texts: pa.Array) -> pa.Array:
    """``FEATURES`` of each whole text; shares of bytes are scaled so that 5 % counts as 1 and more as little more."""
    return in_slices(texts, _features)


def _features(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds -= bounds[0]
    size = np.maximum(1, np.diff(bounds))
    words, offsets = hash_words(texts)
    n = np.diff(offsets)
    windows, places = shingles(words, offsets, 3)
    doubled = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1]) if len(words) else []))[offsets]
    columns = [np.log1p(n) / 5, np.diff(bounds) / np.maximum(1, n) / 10, _repeated(words, offsets) / np.maximum(1, n),
               _repeated(windows, places) / np.maximum(1, n), np.diff(doubled) / np.maximum(1, n)]
    for kind in _KINDS:
        share = np.diff(np.append(0, np.cumsum(kind[data], dtype=np.int32))[bounds]) / size
        columns.append(np.tanh(share * 20) * 1.3)
    values = np.stack(columns, axis=1)
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), values.ravel())


@dataclass
class Ranking:
    weights: list[float]
    cut: float

    def score(self, values: Column) -> Column:
        """0 to 1; 0.5 at the cut, higher for texts that would be preferred."""
        total = sum((values[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(self.cut - total))


def fit(labelled: DataFrame, most_rows: int = 20_000, pairs_each: int = 8, decay: float = 1e-3) -> Ranking:
    """Learn from ``values`` (of ``features``) and ``label`` (1 good, 0 poor) of at most ``most_rows`` rows, chosen by a hash of ``doc_id``.

    Rows with another label are left out. Without labels of both kinds every text scores 0.5.
    """
    rows = labelled.where("label IN (0, 1)").select("values", "label").orderBy(F.xxhash64("doc_id"), "label").limit(most_rows).collect()
    values = np.array([r[0] for r in rows]).reshape(-1, len(FEATURES))
    good = np.array([r[1] == 1 for r in rows], bool)
    weights = np.zeros(len(FEATURES))
    if not good.any() or good.all():
        return Ranking(weights.tolist(), 0.0)
    random = np.random.default_rng(5)
    n = pairs_each * max(good.sum(), (~good).sum())
    apart = values[good][random.integers(0, good.sum(), n)] - values[~good][random.integers(0, (~good).sum(), n)]
    for _ in range(30):
        chance = 1 / (1 + np.exp(-apart @ weights))
        slope = apart.T @ (1 - chance) / n - decay * weights
        curve = (apart * (chance * (1 - chance))[:, None]).T @ apart / n + decay * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    scores = np.sort(values @ weights)
    poor = int((~good).sum())
    return Ranking(weights.tolist(), float(scores[poor - 1] + scores[poor]) / 2)
