"""Encoding texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE vocabularies with 50,257 entries.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER_FILE = "byte_bpe_50k.json"
#: The pattern's engine runs out of stack on white space of about a million characters.
LONG_SPACE = 50_000
_LONG_SPACE = re.compile(f"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_SPACE},}}")


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the one in the folder ``TOKENIZER_DIR``.

    It is read where the job starts and travels with it, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def load_encoding(content: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer file in JSON.

    Ids in such a file follow the order of its merges, which is all that the encoder needs. It
    gives the same ids as the ``tokenizers`` library, several times faster.
    """
    spec, byte = json.loads(content), _byte_of_sign()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a text; null counts as empty. Names of special tokens in the text become their ids.

    The pattern takes white space as one piece, but for a last character before a word. Very long
    white space is cut out the same way and encoded by itself, which gives the same ids.
    """
    text = text or ""
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
        before_word = space.end() < len(text) and not text.startswith(tuple(encoding.special_tokens_set), space.end())
        end = space.end() - before_word
        ids.append(encoding.encode_to_numpy(text[at : space.start()], allowed_special="all"))
        ids.append(np.array(encoding._encode_single_piece(text[space.start() : end]), np.uint32))
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], allowed_special="all")])
