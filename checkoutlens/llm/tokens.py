"""Token ids of whole texts by a vocabulary that drops white space and marks word ends."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from struct import pack

# Memory for words seen lately: the newer half moves over the older one when full.
CACHE_BYTES = 32 << 20
# What an entry takes beside its word and ids.
_ENTRY_BYTES = 160
# Letters that are lower case and in normal form.
_LETTERS = "a-zß-öø-ÿ"
# Words that need no normal form.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# What the vocabulary splits words into before it looks for tokens.
_PIECES = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _letter_bytes() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _tokenizers(path: str) -> tuple:
    """The whole tokenizer of a vocabulary file and the one of its plain byte strings,
    once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    of, plain = _letter_bytes(), {}
    for token, i in vocabulary.items():
        core = token.removesuffix("</w>")
        if not token.startswith("<|"):
            plain[bytes(of[c] for c in core) + b" " * (core != token)] = i
    return Tokenizer.from_file(path), Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=plain, special_tokens={})


class WordEncoder:
    """Encodes texts word by word with a byte-level vocabulary whose last token of a word ends in ``</w>``.

    White space always separates tokens of such a vocabulary, so a text's ids are
    those of its words in order, and repeated words are encoded once.  No token
    holds a space, so a space can stand for the end of a word: the vocabulary
    then is one of plain byte strings, with ids in the order in which they are
    merged.  Words beyond ASCII and Latin letters go through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.full, self.plain = _tokenizers(path)
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def _word(self, word: bytes) -> bytes:
        known = self.older.get(word)
        if known is not None:
            return known
        text = word.decode("utf-8", "replace")
        if b"<|" in word or not _PLAIN.fullmatch(text):
            ids = self.full.encode(text, add_special_tokens=False).ids
        else:
            text = text.lower()
            ids = self.plain.encode_ordinary(f"{text if word.isalpha() else ' '.join(_PIECES.findall(text))} ")
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        # Only special tokens, such as <|endoftext|>, depend on the case of ASCII letters.
        words = (text if b"<|" in text else text.lower()).split()
        missing = set(words).difference(self.words)
        if missing and self.held > CACHE_BYTES // 2:
            self.older, self.words, self.held = self.words, {}, 0
            missing = set(words)
        for word in missing:
            ids = self.words[word] = self._word(word)
            self.held += len(word) + len(ids) + _ENTRY_BYTES
        return b"".join(map(self.words.__getitem__, words))


def word_encoder(path: str) -> WordEncoder:
    """An encoder of a vocabulary file.  The words it has seen go with it, so a worker
    that waits for its next task holds no more than the vocabulary."""
    return WordEncoder(path)
