"""Document fingerprints from spot signatures.

Common words (articles, prepositions and the like) stand all through natural prose and
rarely in headings, menus or tables. Each one, with the two content words that follow it,
is a signature; the set of a text's signatures is its fingerprint. Likeness is the Jaccard
similarity of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from starlens.llm.jaccard_join import similar_groups
from starlens.llm.words import ALPHANUMERIC, hash_words, in_slices, mix, sets

#: Common words of English, German, French and Spanish after which a signature starts.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au aux dans du est et la le les par pas pour que qui sur un une
al como con de el en es las los no por se su y
""".split()
CHAIN = 2
_anchors = np.sort(hash_words(pa.array(ANCHORS))[0])
_places = mix(np.arange(1, CHAIN + 2, dtype=np.uint64)) | np.uint64(1)


def spot_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct signatures, ascending.

    Words are letters and digits only, A-Z as a-z. A text with words but no signature (too
    short, or without common words) has its whole word sequence as its one signature; a
    text without words has none.
    """
    words, offsets = hash_words(texts, ALPHANUMERIC)
    common = np.isin(words, _anchors)
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common)
    after = np.searchsorted(content, anchors)
    fits = after + CHAIN <= len(content)
    anchors, after = anchors[fits], after[fits]
    text = np.searchsorted(offsets, anchors, "right") - 1
    inside = content[after + CHAIN - 1] < offsets[text + 1]
    anchors, after, text = anchors[inside], after[inside], text[inside]
    found = words[anchors] * _places[0]
    for k in range(CHAIN):
        found += words[content[after + k]] * _places[k + 1]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for i, own in enumerate(sets(mix(found), bounds)):
        a, b = offsets[i], offsets[i + 1]
        if not len(own) and b > a:
            whole = words[a:b] * (mix(np.arange(b - a, dtype=np.uint64)) | np.uint64(1))
            own = mix(whole.sum(dtype=np.uint64, keepdims=True))
        yield own


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """A text's signatures as 8 hex digits each, ascending. Null and blank texts have an empty one."""
    return in_slices(texts, lambda part: pa.array(
        [np.unique(x >> np.uint64(32)).astype(">u4").tobytes().hex() for x in spot_sets(part)], pa.string()))


def _likeness(one: str, other: str) -> float:
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    both = np.concatenate([np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other)]).astype(np.uint32)
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


@arrow_udf(DoubleType())
def likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Share of the signatures of two fingerprints that are in both, 0 to 1; 1 if they are equal."""
    return pa.array(map(_likeness, ones.to_pylist(), others.to_pylist()), pa.float64())


def spot_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of ``doc_id, text`` whose signature sets have a likeness of ``percent`` / 100 or more.

    Sets meet by length and rare signatures; see ``jaccard_join.similar_groups``.
    """
    return similar_groups(documents, percent, of=spot_sets)
