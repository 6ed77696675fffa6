"""A byte-level BPE tokenizer that tasks can carry with them."""

import base64
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Splits a text into contractions, words, numbers, punctuation and white space before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The splitter overflows its stack on about a million white space characters in a row.
MAX_WHITESPACE_RUN = 500_000


class Tokenizer:
    """The vocabulary of a rank file: a base64 token and its id on each line.

    ``path`` defaults to ``DEFAULT_RANK_FILE`` in the folder that ``TOKENIZER_DIR`` names. The file is read where
    the object is made and travels with it, so executors do not need it.
    """

    def __init__(
        self, path: str | Path | None = None, split_pattern: str = SPLIT_PATTERN
    ):
        self._rank_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANK_FILE
        ).read_bytes()
        self._split_pattern = split_pattern

    def __getstate__(self) -> dict:
        return {"_rank_file": self._rank_file, "_split_pattern": self._split_pattern}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """The id of each token."""
        fields = self._rank_file.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def size(self) -> int:
        """The first id that no token has."""
        return max(self.ranks.values()) + 1

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self._split_pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.size, np.int32)
        lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return lengths

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text. Nothing in it is special, and tokens end after each ``LONGEST_BLANK_RUN``."""
        runs = re.finditer(r"\s{100,}", text) if len(text) > MAX_WHITESPACE_RUN else ()
        cuts = [
            cut
            for run in runs
            for cut in range(
                run.start() + MAX_WHITESPACE_RUN, run.end(), MAX_WHITESPACE_RUN
            )
        ]
        pieces = (text[start:end] for start, end in pairwise([0, *cuts, len(text)]))
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(piece, disallowed_special=())
                for piece in pieces
            ]
        )

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each token of a text starts and ends, in code points. Tokens that split a character share it."""
        lengths = self._token_bytes[self.encode(text)]
        ends = np.cumsum(lengths)
        if text.isascii():
            return ends - lengths, ends
        characters_begun = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
        )
        return characters_begun[ends - lengths] - 1, characters_begun[ends - 1]
