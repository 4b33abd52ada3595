"""Token ids of whole texts from public byte-pair tokenizer files.

Both encoders give the ids of the ``tokenizers`` library for its file, with
special tokens in a text taken as ordinary text. They read the vocabulary
from that file and run the merges with ``tiktoken``, several times as fast.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from orderlens.llm.text import Memo

ID = np.dtype("<u4")
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_END = "</w>"
# Stands for the word end while merging; words that hold this character go to the library itself.
_MARK = "\x01"


def _vocabulary(path: str) -> tuple[dict, dict[bytes, int]]:
    """The file's settings and its merged byte strings with their ids, which follow the merge order."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in special:
            end = spec["model"]["end_of_word_suffix"] is not None and token.endswith(_WORD_END)
            symbols = token.removesuffix(_WORD_END) if end else token
            ranks[bytes(byte_of[c] for c in symbols) + _MARK.encode() * end] = i
    return spec, ranks


def _expect(settings: object, known: object, path: str) -> None:
    """Refuse a file that splits or normalises texts in another way than its encoder does."""
    if settings != known:
        raise ValueError(f"{path} has settings that this encoder does not follow: {settings}")


class ByteLevelEncoder:
    """For files that keep white space in their tokens."""

    def __init__(self, path: str):
        spec, ranks = _vocabulary(path)
        split = spec["pre_tokenizer"] or {}
        _expect([spec["normalizer"], *map(split.get, ("type", "add_prefix_space", "use_regex"))], [None, "ByteLevel", False, True], path)
        self.merges = tiktoken.Encoding(path, pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, data: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return np.array(self.merges.encode_ordinary(data.decode("utf-8", "replace")), ID).tobytes()


class WordEncoder:
    """For files that lower-case a text, drop its white space and mark word ends.

    The ids of a text are those of its words, which are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        spec, ranks = _vocabulary(path)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [p["type"] for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        _expect([steps, splits], [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]], path)
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.merges = tiktoken.Encoding(path, pat_str=f"[^{_MARK}]*{_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.memo = Memo({}, self._word)

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if _MARK in text:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, ID).tobytes()
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        marked = "".join([part + _MARK for part in self.parts.findall(text)])
        return np.array(self.merges.encode_ordinary(marked), ID).tobytes()

    def encode(self, data: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        self.memo.trim()
        return b"".join(map(self.memo.__getitem__, data.split()))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> ByteLevelEncoder | WordEncoder:
    """The encoder for a tokenizer file, shared by all tasks that a Python worker runs."""
    with open(path, encoding="utf-8") as f:
        ends = json.load(f)["model"]["end_of_word_suffix"]
    return WordEncoder(path) if ends else ByteLevelEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
