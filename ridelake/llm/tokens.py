"""Token ids of a byte-level BPE tokenizer, fast enough for whole corpora."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as that pattern knows it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Longer texts are encoded in slices of about this many characters.
SLICE_CHARS = 1_000_000
#: Longer runs of white space are left to the slower tokenizer: the faster one fails at about a million.
BLANK_RUN = 100_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in such vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (byte for byte in range(256) if byte not in plain)
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, in a fraction of its time.

    ``definition`` is the JSON text of a byte-level BPE tokenizer whose ids
    follow its merges; any other kind is refused.
    """

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        self._tokenizer = Tokenizer.from_str(definition)
        special = {token.content: i for i, token in self._tokenizer.get_added_tokens_decoder().items()}
        letters = _byte_letters()
        ranks = {bytes(map(letters.get, token)): i for token, i in model["vocab"].items() if token not in special}
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
        merged = [ranks[bytes(map(letters.get, "".join(pair)))] for pair in pairs]
        if merged != sorted(merged):
            raise ValueError("the ids of this tokenizer don't follow its merges")
        self._bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._cut = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
        self._blank = re.compile(f"[{SPACE}]{{{BLANK_RUN}}}")
        self.dtype = np.dtype("<u2" if self._bpe.max_token_value < 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. They never depend on what lies across the start of white space, where it may be cut."""
        found, at = [], 0
        while at < len(text):
            cut = self._cut.search(text, at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else None
            end = cut.start() if cut else len(text)
            part = text[at:end]
            if len(part) >= BLANK_RUN and self._blank.search(part):
                found.append(np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, self.dtype))
            else:
                found.append(self._bpe.encode_to_numpy(part, allowed_special="all").astype(self.dtype))
            at = end
        return np.concatenate(found) if found else np.zeros(0, self.dtype)
