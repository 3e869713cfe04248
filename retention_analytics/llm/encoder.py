"""Token ids of whole texts by a tokenizers file with a byte-level BPE.

tiktoken merges by the vocabulary of that file.  It gives the same ids as
tokenizers in about a fifth of the time, as it keeps no offsets.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# The usual split of such tokenizers: endings, letters, digits, other signs, white space.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def read_byte_bpe(path: str) -> dict:
    """The contents of a tokenizers file, which must be a byte-level BPE with the usual split."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError(f"{path} is not a byte-level BPE with its usual split")
    return spec


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the files: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; a special string in a text is one token."""
    import tiktoken
    from tokenizers import Tokenizer

    spec = read_byte_bpe(path)
    vocabulary, byte_of = spec["model"]["vocab"], byte_alphabet()
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if made != sorted(set(made)):
        raise ValueError(f"{path} doesn't number its tokens in the order of its merges")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): n for t, n in vocabulary.items() if t not in special}
    encoding = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    slow = Tokenizer.from_file(path)
    slow.no_truncation()
    slow.no_padding()

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its split gives up on millions of spaces in a row
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
