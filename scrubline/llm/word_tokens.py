"""Fast encoding of whole texts with a word-level BPE vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer

from scrubline.llm.worker_memory import remembered

#: Below U+0300 every character is in NFC already and its class never changed between Unicode versions.
UNUSUAL = re.compile(r"[\x1c-\x1f̀-\U0010ffff]|<\|")
#: What the vocabulary's own splitter finds between white space: contractions, letters, single digits, the rest.
WORD_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_²³¹¼-¾]+|[\d²³¹¼-¾]|(?:[^\w\s]|_)+")
#: Words remembered by a Python process, about 200 bytes each.
REMEMBERED_WORDS = 1_000_000


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Encodes texts as the tokenizer in ``path`` does, a word at a time, as little-endian 32-bit ids.

    No token of this kind of vocabulary spans white space, so a word's ids are looked up where it
    was seen before. Texts with characters whose handling depends on their neighbours or on the
    Unicode version, or with what may be a special token, go to the tokenizer whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bytes = _byte_characters()

    def __missing__(self, word: str) -> bytes:
        parts = [word] if word.isalpha() else WORD_PARTS.findall(word)
        if len(parts) > 1:
            encoded = b"".join(map(self.__getitem__, parts))
        else:
            ids = [t.id for p in parts for t in self.model.tokenize(p.encode().decode("latin-1").translate(self.bytes))]
            encoded = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED_WORDS and len(word) <= 40:
            self[word] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.__getitem__, text.lower().split()))


def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a file: later tasks of a reused Python worker know the words of earlier ones."""
    return remembered(("word encoder", path), lambda: WordEncoder(path))
