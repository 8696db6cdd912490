"""Token ids of whole texts, with every word encoded once per Python worker.

The tokenizer drops white space and never joins characters across it, so the ids of a text are
the ids of its words in turn. Natural text repeats its words, hence a worker keeps the ids of the
words it has met and hands only new ones to the tokenizer. Texts that hold one of the tokenizer's added
tokens, such as an end-of-text mark, are encoded whole, since those are looked for before words are.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words a worker remembers; beyond that it starts afresh, so its memory stays bounded.
REMEMBERED_WORDS = 500_000

# Without the apostrophe, which can begin a token with letters.
PUNCTUATION = string.punctuation.replace("'", "")
# Python counts these as white space, the tokenizer doesn't.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
BYTE_NAMES = ByteLevel(add_prefix_space=False, use_regex=False)


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # In any case of letters: lower-cased here, a text must not gain a token that it doesn't hold.
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.IGNORECASE)

    def _encode(self, word: str) -> bytes:
        # Where nothing is left to normalise or to split, only the bytes' names and the merges remain.
        if word.isascii() and word.isalpha() and word.islower():
            ids = [t.id for t in self.merge(word)]
        elif word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            ids = [t.id for t in self.merge(BYTE_NAMES.pre_tokenize_str(word)[0][0])]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        # Letters and the punctuation that ends a word never share a token, so "word," and
        # "word" share an entry.
        body = word.rstrip(PUNCTUATION)
        # Lower case can add a mark to the last letter, which does join the punctuation.
        if body and body != word and body.lower()[-1].isalpha():
            ids = self[body] + self[word[len(body) :]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self._encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: str | None, end_id: int) -> bytes:
        """The ids of a whole text (null: empty), then ``end_id``."""
        text, end = text or "", end_id.to_bytes(4, "little")
        if self.added.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + end
        # Lower case is the tokenizer's own first step; for plain ASCII it commutes with the rest.
        text = text.lower() if text.isascii() else text
        words = filter(None, WHITE_SPACE.split(text)) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words)) + end


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """The worker's table of words, kept from task to task."""
    return WordIds(tokenizer_file)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """One list of 32-bit ids per document, without a Python object per id."""
    ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
