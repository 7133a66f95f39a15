"""Token ids of whole texts, as the ``tokenizers`` library gives them.

A plain byte-level BPE file is run by tiktoken over the file's own vocabulary,
which gives the same ids several times faster. Texts that name a special
token, and tokenizer files of another kind, go to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# Split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters by which a byte-level vocabulary writes bytes: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_bpe(spec: dict):
    """A tiktoken encoding equal to the file's model, or None where the file
    is not a plain byte-level BPE with merges in the order of their ids."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not spec.get("normalizer")
        and not model.get("dropout")
        and not model.get("ignore_merges")
        and not model.get("continuing_subword_prefix")
        and not model.get("end_of_word_suffix")
    )
    if not plain:
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    import tiktoken

    letters = byte_letters()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenEncoder:
    """Encodes whole texts with a ``tokenizers`` JSON file, without adding
    begin, end or other tokens, truncation or padding."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.bpe = _byte_bpe(spec)

    def is_plain(self, text: str) -> bool:
        """Whether the byte-level BPE alone encodes this text."""
        return self.bpe is not None and not any(s in text for s in self.special)

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.is_plain(text):
            return np.array(self.bpe.encode_ordinary(text), "<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder for each file and worker process."""
    return TokenEncoder(path)
