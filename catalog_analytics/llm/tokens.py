"""Token ids of texts as flat little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

TOKEN_BYTES = 4
#: How byte-level BPE tokenizers of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def record_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    """One or more rows as an Arrow batch."""
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _encoding(tokenizer_json: str, pattern: str = SPLIT_PATTERN, word_end: str = "") -> tiktoken.Encoding:
    """The tokenizer of a ``tokenizers`` file in the faster library, with the same ids.

    The file spells each byte as a printable character: itself where it is
    one, otherwise the next unused character from 256 on. If it marks the ends
    of words by ``word_end``, a space marks them here.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    content = json.loads(tokenizer_json)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {
        bytes(byte_of[char] for char in token.removesuffix(word_end)) + b" " * (word_end != "" and token.endswith(word_end)): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._encoding = _encoding(tokenizer_json)

    def ids(self, text: str | None, special: bool = True) -> np.ndarray:
        """The ids of a text; none for a null or empty one.

        Special tokens spelled out in it count as such, or as ordinary text if ``special`` is false.
        """
        spelled = "all" if special else set()
        return self._encoding.encode_to_numpy(text or "", allowed_special=spelled, disallowed_special=()).astype("<u4")


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process, kept for its later tasks."""
    return TextEncoder(tokenizer_json)


_LATIN = "a-z\u00df-\u00f6\u00f8-\u024f"
#: Lower-case words of ASCII and Latin letters and common punctuation, which every normal form leaves as they are.
LATIN_WORD = re.compile(f"[\x00-\x7f{_LATIN}\u00a1\u00ab\u00bb\u00bf\u2010-\u2027]*")
#: How a tokenizer of lower-case words cuts them.
LATIN_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^ \t\n\r\f\v0-9{_LATIN}]+")


class WordEncoder(dict[str, bytes]):
    """Encodes whole texts with a tokenizer of lower-case words, whose tokens never reach across a space.

    Texts are cut at spaces and line ends, and the ids of each word are kept
    for its next occurrence. All are forgotten once there are ``most``, which
    bounds the memory and changes no result.
    """

    def __init__(self, tokenizer_json: str, most: int = 1 << 19):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._encoding = _encoding(tokenizer_json, pattern="[^ ]+ ", word_end="</w>")
        self._most = most

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if LATIN_WORD.fullmatch(lower) and "<|" not in word:
            ids = self._encoding.encode_ordinary(" ".join(LATIN_PIECES.findall(lower)) + " ")
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= self._most:
            self.clear()
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def token_bytes(self, text: str | None) -> bytes:
        """The ids of a text as flat integers; none for a null or blank one."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, kept for its later tasks."""
    return WordEncoder(tokenizer_json)
