"""Token ids of whole batches of texts for byte-level BPE vocabularies.

A text is first cut into pieces (words with their leading space, numbers,
punctuation, white space), and BPE never merges across pieces. Pieces repeat
heavily, so a batch is cut with array operations, its distinct pieces are
encoded once, and the ids are gathered back in text order. The result equals
encoding each text on its own.
"""

from __future__ import annotations

import functools
import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: English contractions that are pieces of their own.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PIECES_KEPT = 600_000
PIECES_AT_ONCE = 2_000


def default_tokenizer() -> str:
    """Path of the 50k byte-level BPE file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None) -> str:
    """The tokenizer's JSON text. It is read once where the job starts and
    shipped with the task code (1.5 MB), so executors need no copy of the file."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


@functools.cache
def character_classes() -> np.ndarray:
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    by_category = {"L": LETTER, "N": NUMBER}
    classes[:] = [by_category.get(unicodedata.category(chr(c))[0], OTHER)
                  for c in range(sys.maxunicode + 1)]
    classes[list(WHITE_SPACE)] = SPACE
    return classes


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Which characters start a piece. ``breaks`` are positions between texts."""
    kind = character_classes()[codes]
    kind[breaks] = BREAK
    before = np.concatenate(([BREAK], kind[:-1]))
    start = (kind != before) | (kind == BREAK)
    # The last white space before a word stands apart, and a blank joins the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE))
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    quotes = np.flatnonzero((codes == 0x27) & start)
    for text in CONTRACTIONS:
        tail = [ord(c) for c in text[1:]]
        found = quotes[quotes + len(tail) < len(codes)]
        for k, c in enumerate(tail, 1):
            found = found[(codes[found + k] == c) & (kind[found + k] == LETTER)]
        start[found + 1] = False
        rest = found + len(text)
        rest = rest[rest < len(codes)]
        start[rest[kind[rest] == LETTER]] = True
    return start


def gather(flat: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked runs ``flat[offsets[i]:offsets[i + 1]]``; also their lengths."""
    lengths = np.diff(offsets)[picks]
    ends = np.cumsum(lengths)
    index = np.arange(ends[-1] if len(ends) else 0)
    index += np.repeat(offsets[:-1][picks] - (ends - lengths), lengths)
    return flat[index], lengths


class BatchEncoder:
    """Encodes lists of texts. ``encode_pieces`` maps distinct pieces to their
    ids (little-endian unsigned 32-bit); ``special`` maps marker strings, which
    are single tokens wherever they stand in a text, to their ids. Encoded
    pieces are remembered up to ``pieces_kept``; beyond that, those that the
    current texts do not use are forgotten."""

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]], special: dict[str, int],
                 pieces_kept: int = PIECES_KEPT):
        self.encode_pieces, self.special, self.pieces_kept, self.known = encode_pieces, special, pieces_kept, {}

    def _segments(self, text: str, end_id: int | None) -> list[tuple[str, int | None]]:
        """The text cut at its special tokens; each part with the id that follows it."""
        parts = [(text, end_id)]
        for marker, token in self.special.items():
            if marker in text:
                parts = [(piece, after if k == last else token) for part, after in parts
                         for pieces in [part.split(marker)] for last in [len(pieces) - 1]
                         for k, piece in enumerate(pieces)]
        return parts

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        known = self.known
        new = [p for p in pieces if p not in known]
        if len(known) + len(new) > self.pieces_kept:
            known = self.known = {p: known[p] for p in pieces if p in known}
        known.update(zip(new, self.encode_pieces(new), strict=True))
        return [known[p] for p in pieces]

    def encode(self, texts: list[str], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids start (one
        more entry than texts). ``end_id`` is appended to each text."""
        if not texts:
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        segments = [self._segments(text, end_id) for text in texts]
        parts = [part for segment in segments for part in segment]
        joined = "\n".join([text for text, _ in parts] + [""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(text) + 1 for text, _ in parts]) - 1
        start = piece_starts(codes, breaks)
        at = np.flatnonzero(start)
        data = joined.encode()
        if len(data) == len(codes):
            offsets = np.append(at, len(data))
        else:
            width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            offsets = np.append((np.cumsum(width) - width)[at], len(data))
        pieces = pa.Array.from_buffers(pa.large_string(), len(at), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        picks = pieces.indices.to_numpy().astype(np.int64)
        encoded = self._ids_of(pieces.dictionary.to_pylist())
        # What follows a part: nothing, the end id or a special token.
        follows = sorted({token for _, token in parts if token is not None})
        place = {token: len(encoded) + 1 + k for k, token in enumerate(follows)} | {None: len(encoded)}
        broken = np.searchsorted(at, breaks)
        picks[broken] = [place[token] for _, token in parts]
        encoded += [b"", *(int(token).to_bytes(4, "little") for token in follows)]
        flat = np.frombuffer(b"".join(encoded), "<u4")
        bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in encoded])))
        ids, lengths = gather(flat, bounds, picks)
        ends = np.cumsum(lengths)[broken[np.cumsum([len(s) for s in segments]) - 1]]
        return ids, np.concatenate(([0], ends))


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    return {token["content"]: token["id"] for token in json.loads(tokenizer_json)["added_tokens"]}


@functools.lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str, pieces_kept: int = PIECES_KEPT) -> BatchEncoder:
    """An encoder whose pieces go through the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoding.ids, "<u4") for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    line_break, = ids_of(["\n"])

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        """Pieces go through the library as lines of longer texts, which costs far less than a call for
        each. Only white space can hold or join a line break, so it is encoded on its own."""
        out: list[bytes] = [b""] * len(pieces)
        blank = [k for k, piece in enumerate(pieces) if piece.isspace() or not piece]
        for k, ids in zip(blank, ids_of([pieces[k] for k in blank]), strict=True):
            out[k] = ids.tobytes()
        apart = set(blank)
        lines = [k for k in range(len(pieces)) if k not in apart]
        for start in range(0, len(lines), PIECES_AT_ONCE):
            part = lines[start:start + PIECES_AT_ONCE]
            ids, = ids_of(["\n".join([pieces[k] for k in part])])
            ends = np.append(np.flatnonzero(ids == line_break[0]), len(ids)).tolist()
            data, begin = ids.tobytes(), 0
            for k, end in zip(part, ends, strict=True):
                out[k] = data[4 * begin:4 * end]
                begin = end + 1
        return out

    return BatchEncoder(encode_pieces, special_tokens(tokenizer_json), pieces_kept)
