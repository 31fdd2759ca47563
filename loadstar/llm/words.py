"""Words of whole batches of texts, cut with array operations on UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Bytes of words that end at white space (blank, tab to carriage return).
BETWEEN_SPACES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Bytes of words made of ASCII letters and any characters beyond ASCII.
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
#: Bytes of words made of ASCII letters and digits and any characters beyond ASCII.
LETTERS_AND_DIGITS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    distinct: list[bytes]  # the distinct words
    picks: np.ndarray      # each word of the batch, as a place in ``distinct``
    bounds: np.ndarray     # where each text's words start in ``picks``; one more entry than texts


def words_of(texts: list[str], inside: np.ndarray = BETWEEN_SPACES, lower: bool = True) -> Words:
    """The words of each text, A-Z in lower case unless told otherwise. ``inside`` tells which bytes belong to words."""
    encoded = [text.encode() for text in texts]
    raw = b"\n".join(encoded) + b"\n"
    if lower:
        raw = raw.translate(_LOWER)
    data = np.frombuffer(raw, np.uint8)
    word = inside[data]
    first = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
    place = np.cumsum(word) - word
    offsets = np.append(place[first], int(word.sum())).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(first), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[word])]).dictionary_encode()
    starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in encoded])))
    return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64),
                 np.searchsorted(first, starts))
