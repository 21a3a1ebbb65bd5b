"""Token ids of whole texts from a byte-level BPE file, equal to encoding each text in one call.

Encoding is the dearest step of writing or packing tokens, and most words of a corpus repeat. A text is
therefore cut only where the tokenizer itself always cuts, each distinct piece is encoded once, and later
occurrences are looked up.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

#: The characters that count as white space in the tokenizer's own split pattern.
SPACES = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: White space with the characters after it, less any punctuation behind a plain word. An apostrophe is
#: left with its word, since it may begin a contraction.
PIECE = re.compile(f"[{SPACES}]*+[{LETTERS}]++(?=[!-&(-/:-@|])|[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
SPACE = re.compile(f"[{SPACES}]")
#: A word with at most a space or a line feed before it: most pieces are one.
is_word = re.compile(f"[ \\n]?[{LETTERS}]+").fullmatch

#: Distinct pieces that a worker process remembers; 1,000 take about 0.2 MB. Longer ones rarely come again.
REMEMBERED_PIECES = 300_000
REMEMBERED_CHARS = 30
#: Pieces that it goes on remembering when there are too many, and between tasks. Those met first are the most frequent, on the whole.
KEPT_PIECES = 100_000
#: Pieces looked up at a time, and new ones encoded in one call: the tokenizer holds some 100 bytes a token.
BLOCK_PIECES = 50_000


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, with no special tokens around them."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # A token's string has one character for each byte of text behind it.
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.id_bytes[number] = len(token)
        # Words need no split pattern. The same model takes them one to a line, in its own characters for bytes.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.byte_chars = _byte_chars()
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a missing or empty text has none."""
        if not text:
            return b""
        pieces = PIECE.findall(text)
        return b"".join([self._look_up(pieces[at : at + BLOCK_PIECES]) for at in range(0, len(pieces), BLOCK_PIECES)])

    def forget_rare(self) -> None:
        """Free most of the memory at the end of a task, as the worker process may go on to other work."""
        self._keep_first()
        pa.default_memory_pool().release_unused()

    def _keep_first(self) -> None:
        self.known = dict(islice(self.known.items(), KEPT_PIECES))

    def _look_up(self, pieces: list[str]) -> bytes:
        new = set(pieces).difference(self.known)
        if new and len(self.known) + len(new) > REMEMBERED_PIECES:
            self._keep_first()
            new = set(pieces).difference(self.known)
        if new:
            self._encode_pieces(new)
        ids = b"".join(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del self.known[piece]
        return ids

    def _encode_pieces(self, pieces: set[str]) -> None:
        words, joined = [], []
        for piece in pieces:
            if is_word(piece):
                words.append(piece)
            elif SPACE.match(piece[-1]):  # white space alone depends on what follows it
                self.known[piece] = self._ids(piece).tobytes()
            else:
                joined.append(piece)
        if words:
            lines = "\0".join(words).replace("\n", "\n\0").encode()  # a line feed is a token of its own
            lines = charmap_decode(lines, "strict", self.byte_chars)[0]
            ids = self.words.encode_batch_fast([lines], add_special_tokens=False)[0].ids
            self._remember(words, words, np.array(ids, dtype="<u4"))
        if joined:
            # A line feed in front of a piece without white space is a token of its own, and is left out again.
            spaced = [piece if SPACE.match(piece) else "\n" + piece for piece in joined]
            self._remember(joined, spaced, self._ids("".join(spaced)))

    def _remember(self, pieces: list[str], encoded: list[str], ids: np.ndarray) -> None:
        """Share out the ids of ``encoded``: the pieces in order, some with a token of one byte before them."""
        ends = np.cumsum([len(piece.encode()) for piece in encoded])
        cuts = 4 * (np.searchsorted(np.cumsum(self.id_bytes[ids]), ends, side="left") + 1)
        data = ids.tobytes()
        start = 0
        for piece, whole, end in zip(pieces, encoded, cuts.tolist()):
            self.known[piece] = data[start if whole is piece else start + 4 : end]
            start = end

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


def _byte_chars() -> str:
    """The character that byte-level vocabularies have for each byte; byte 0 ends a line instead."""
    shown = [byte for byte in range(256) if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174]
    others = iter(range(256, 512))
    chars = [chr(byte if byte in shown else next(others)) for byte in range(256)]
    return "\n" + "".join(chars[1:])


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file's content; its pieces outlive a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for each core
    return TextEncoder(tokenizer_json)
