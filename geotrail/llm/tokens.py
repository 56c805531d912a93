"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re

import tiktoken

# How this kind of vocabulary splits a text before merging bytes.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
# White space too long for the pattern, which steps back from it one character at a time.
GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class TokenEncoder:
    """Encodes texts to token ids as little-endian unsigned 32-bit bytes.

    ``ranks_file`` has a base64 token and its id in each line. The end-of-text
    token has the next free id; with ``special``, its name in a text stands for
    it, otherwise for itself.
    """

    def __init__(self, ranks_file: str, special: bool = True):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._names = {END_OF_TEXT: len(ranks)} if special else {}
        self._encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self._names)

    def strings(self) -> list[bytes]:
        """The bytes that each ordinary token stands for, by id."""
        return [self._encoding.decode_single_token_bytes(i) for i in range(self._encoding.n_vocab - len(self._names))]

    def encode(self, text: str) -> bytes:
        try:
            return self._ids(text)
        except ValueError:
            # The last character of white space inside a text goes with what follows, so tokens part before it anyway.
            gaps = [m.end() for m in GAP.finditer(text)]
            cuts = [0, *(end - 1 for end in gaps if end < len(text) and not text.startswith(tuple(self._names), end)), len(text)]
            return b"".join(self._ids(text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def _ids(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype("<u4").tobytes()
