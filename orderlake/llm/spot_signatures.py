"""Document fingerprints from spot signatures.

A spot is a common word; its signature is that word with the two content words
that follow it (Theobald, Siddharth and Paepcke, "SpotSigs", 2008). Running text
is full of spots while menus and lists have few, so the set of a document's
signatures stands for its prose. Likeness is the Jaccard similarity of two sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.hashing import ALPHANUMERIC, mix, pieces, sequence_hashes, text_bytes, word_hashes

#: Common words of English, German, French and Spanish that open a signature.
COMMON_WORDS = (
    "the a an of to in and is are was be by for from on that this with as at it or not "
    "der die das ein eine und ist zu von mit den im nicht auf sich für als "
    "le la les un une et est de des du que qui dans pour pas sur par avec "
    "el los las una y es en del se por con para no su al como"
)
CHAIN = 2  # content words in a signature


def _hashes(words: str) -> np.ndarray:
    return np.unique(word_hashes(*text_bytes(pa.array([words])), ALPHANUMERIC)[0])


def signatures(texts: pa.Array, common: str = COMMON_WORDS) -> list[np.ndarray]:
    """The sorted distinct signatures of each text, as 32-bit numbers.

    A text with words but without a complete signature has one, of all its
    words; NULL, empty and wordless texts have none. Case is ignored.
    """
    anchors, found = _hashes(common), []
    for batch in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        words, bounds = word_hashes(*text_bytes(batch.column("text")), ALPHANUMERIC)
        common_at = np.zeros(len(words), bool)
        if len(words):
            common_at = anchors[np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)] == words
        spots, content = np.flatnonzero(common_at), np.flatnonzero(~common_at)
        following = np.searchsorted(content, spots)
        whole = following + CHAIN <= len(content)
        spots, following = spots[whole], following[whole]
        end = bounds[np.searchsorted(bounds, spots, "right")]
        inside = content[following + CHAIN - 1] < end if len(spots) else np.zeros(0, bool)
        spots, following = spots[inside], following[inside]
        code = words[spots]
        for k in range(CHAIN):
            code = mix(code + words[content[following + k]])
        code = (code >> np.uint64(32)).astype(np.uint32)
        cuts = np.searchsorted(spots, bounds)
        for i in range(batch.num_rows):
            own = np.unique(code[cuts[i] : cuts[i + 1]])
            count = bounds[i + 1] - bounds[i]
            if not len(own) and count:
                own = (sequence_hashes(words[bounds[i] : bounds[i + 1]], int(count)) >> np.uint64(32)).astype(np.uint32)
            found.append(own)
    return found


def as_text(signature_set: np.ndarray) -> str:
    """A set as text: eight hexadecimal digits per signature, in ascending order."""
    return signature_set.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sets; 0 without a comparison if their sizes alone rule out ``least``. Two empty sets are alike."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def compare_versions(text: str, *others: str) -> Column:
    """Fingerprints of a text and of the other columns, and how like the first each other one is.

    A struct of ``fingerprints`` (:func:`as_text`, in the order given) and
    ``likeness`` (one number per other column). NULL reads as an empty text.
    """

    @F.arrow_udf("struct<fingerprints:array<string>,likeness:array<double>>")
    def compare(*columns: pa.Array) -> pa.Array:
        sets = [signatures(c) for c in columns]
        rows = [
            {"fingerprints": [as_text(s) for s in row], "likeness": [likeness(row[0], s) for s in row[1:]]}
            for row in zip(*sets)
        ]
        kind = pa.struct([("fingerprints", pa.list_(pa.string())), ("likeness", pa.list_(pa.float64()))])
        return pa.array(rows, kind)

    return compare(text, *others)
