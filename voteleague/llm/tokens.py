"""Token ids of whole texts, fast enough for large corpora.

The public tokenizers split a text at white space before they merge bytes, so
a text's ids are the ids of its chunks in order. Each task remembers the ids
of chunks it has met and asks the tokenizer only about new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

# Characters with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word before plain punctuation, such punctuation before white space, or else
# all up to the next white space: each ends where the tokenizers end a token too.
# The last letter must stay a letter: some others turn into a letter and a mark, which joins the punctuation.
STOPS = rf"(?<=[A-Za-z\u00c0-\u012f\u0131-\u02af\u0370-\u052f])(?=[,.;:!?{WHITE}]|$)"
SOLID = rf"[^\W\d_]+{STOPS}|[,.;:!?]+(?=[{WHITE}]|$)|[^{WHITE}]+"
# Byte-level tokenizers keep white space and attach one blank to what follows.
KEEPING = re.compile(f" ?(?:{SOLID})|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
DROPPING = re.compile(SOLID)

# A blank between white space belongs to one token with what stands before it.
INNER_BLANK = re.compile(f" [{WHITE}](?<=[{WHITE}] [{WHITE}])")

# Tokenizers spell bytes as characters: those that Latin-1 can print stand for
# themselves, all others in turn for the characters from 256 on.
PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SPELLING = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - PRINTED))}

REMEMBERED_CHARS = 40
# Strings between blanks that are remembered, and pieces of those that had to be cut
# further. Workers keep both between tasks, some 200 bytes for each.
REMEMBERED_STRINGS = 600_000
REMEMBERED_PIECES = 150_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class _Remembered(dict):
    """What a function returns for short strings, worked out once each."""

    def __init__(self, function: Callable[[str], bytes], most: int):
        self.function, self.most = function, most

    def __missing__(self, string: str) -> bytes:
        found = self.function(string)
        if len(string) <= REMEMBERED_CHARS:
            if len(self) >= self.most:
                self.clear()
            self[string] = found
        return found


@lru_cache(maxsize=2)  # a worker's later tasks start with what it has learnt
def encoder(definition: str, keeps_white: bool) -> Callable[[str | None], bytes]:
    """A function from a text (null: empty) to its ids as little-endian 32-bit bytes.

    ``definition`` is the JSON text of a tokenizer. Special tokens written out in
    a text get their own ids, as the tokenizer does by default, and the text
    between them is cut by itself. ``keeps_white`` says whether white space makes
    tokens of its own.

    Texts are cut at blanks, which is quick, and only strings between blanks
    that are new are cut further into chunks.
    """
    tokenizer = Tokenizer.from_str(definition)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    at_special = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})")
    chunks = (KEEPING if keeps_white else DROPPING).findall
    blank = " " if keeps_white else ""

    merge = tokenizer.model.tokenize
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    spelled_blank = blank.translate(SPELLING)
    lower = normal("A") == "a"

    def from_tokenizer(chunk: str) -> bytes:
        """A word of letters is one token before merging, so the merges alone give its ids, much quicker."""
        word = chunk[1:] if keeps_white and chunk[0] == " " else chunk
        if word.isascii() and word.isalpha():
            spelled = (spelled_blank if word is not chunk else "") + (word.lower() if lower else word)
            ids = [token.id for token in merge(spelled)]
        elif (word := normal(chunk)).removeprefix(blank).isalpha():
            ids = [token.id for token in merge(word.encode().decode("latin-1").translate(SPELLING))]
        else:
            ids = tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
        return pack(f"<{len(ids)}I", *ids)

    chunk_ids = _Remembered(from_tokenizer, REMEMBERED_PIECES)

    def by_chunks(text: str) -> bytes:
        return b"".join([chunk_ids[c] for c in chunks(text)])

    def from_blank(string: str) -> bytes:
        return from_tokenizer(blank + string) if string.isalpha() else by_chunks(blank + string)

    after_blank = _Remembered(from_blank, REMEMBERED_STRINGS)

    def between(text: str) -> bytes:
        if keeps_white and INNER_BLANK.search(text):
            return by_chunks(text)
        first, *others = text.split(" ")
        return by_chunks(first) + b"".join([after_blank[s] for s in others])

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in special):
            # Every second part is a special token.
            return b"".join([chunk_ids[part] if i % 2 else between(part)
                             for i, part in enumerate(at_special.split(text))])
        return between(text)

    return encode
