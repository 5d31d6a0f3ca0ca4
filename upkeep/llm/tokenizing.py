"""Encode text to token ids using a ``tokenizers`` definition file.

For plain byte-level BPE, ``tiktoken`` produces the same ids from the same vocabulary over five
times as fast, so it is the fast path for texts on which the two libraries are known to agree.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization pattern, and the bytes stored unescaped in vocabulary files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The libraries use different Unicode versions, so they may disagree on what is a letter outside
# these stable blocks: Latin to Arabic, punctuation and symbols, kana, Han and Hangul.
_UNSTABLE_UNICODE_CHARS = re.compile(
    r"[^\x00-\u06FF\u1E00-\u2BFF\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]"
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text without adding special tokens. Serialized to executors with its vocabulary."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = _build_byte_ranks(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast: Callable | None = None
        self._general: Tokenizer | None = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_fast": None, "_general": None}

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as a uint32 array."""
        is_compatible = not _UNSTABLE_UNICODE_CHARS.search(text) and not any(
            token in text for token in self._added
        )
        if not (self._ranks and is_compatible):
            return self._encode_any(text)
        if self._fast is None:
            self._fast = tiktoken.Encoding(
                "corpus",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            ).encode_to_numpy
        try:
            return self._fast(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million characters.
            return self._encode_any(text)

    def _encode_any(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _build_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to token ids for ``tiktoken``.

    Returns None unless the tokenizer is plain byte-level BPE with ids in merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    escaped = sorted(set(range(256)).difference(_PRINTABLE))
    byte_decoder = {byte: byte for byte in _PRINTABLE} | dict(
        enumerate(escaped, start=256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or merged != sorted(set(merged), key=vocab.get):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
