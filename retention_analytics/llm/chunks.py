"""Byte-level BPE over words that come again and again.

Such a tokenizer first splits a text where white space begins, and no token
spans a split.  So a text's tokens are those of its chunks (a word with the
space before it, or white space), and each chunk is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from retention_analytics.llm.encoder import read_byte_bpe

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Unicode white space, as the tokenizer's own split has it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_WHITE_ONLY = re.compile(f"[{_WHITE}]+")
_CACHED = 1_000_000
_LONG_CHUNK = 64


def white(text: str) -> bool:
    """Whether the text is white space alone."""
    return _WHITE_ONLY.fullmatch(text) is not None


class ChunkTokenizer:
    """Token counts of chunks by a tokenizers file with a byte-level BPE."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        spec = read_byte_bpe(path)
        self.model = spec["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A special string in a text is one token, whatever stands around it.
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.cache: dict[str, int] = {}

    def chunks(self, text: str) -> list[str]:
        """Pieces of the text that are encoded on their own."""
        if self.special is None or not self.special.search(text):
            return _CHUNK.findall(text)
        found, at = [], 0
        for m in self.special.finditer(text):
            found += [*_CHUNK.findall(text[at : m.start()]), m[0]]
            at = m.end()
        return found + _CHUNK.findall(text[at:])

    def learn(self, chunked: list[list[str]]) -> None:
        """Encode what is new in the chunks of several texts."""
        if len(self.cache) > _CACHED:
            self.cache.clear()
        new = list({c for chunks in chunked for c in set(chunks).difference(self.cache)})
        for c, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.cache[c] = len(e.ids)

    def forget(self, chunked: list[list[str]]) -> None:
        """Drop long chunks, which hardly come again."""
        for chunks in chunked:
            for c in chunks:
                if len(c) > _LONG_CHUNK:
                    self.cache.pop(c, None)


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The worker's tokenizer for a file; it keeps what it has encoded across tasks."""
    return ChunkTokenizer(path)


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
