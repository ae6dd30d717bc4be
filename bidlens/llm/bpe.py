"""Byte-pair encoding of whole texts, and decoding, by tree concatenation.

Short texts are encoded in one call.  A long text is halved until the pieces
are short, the pieces are encoded in parallel, and neighbours are joined
bottom-up: a window around the join is encoded again and grows until it
agrees with the tokens of both sides.  A piece's tokens near a cut may be
wrong; away from it they are those of the whole text, because whether two
tokens may stand side by side depends on nothing but the two.  A window that
repeats several tokens of a side therefore continues it exactly.

The work of a text without a single space (which a tokenizer would otherwise
merge as one word) is bounded by the piece length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# How the vocabulary's tokenizer parts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECE_CHARS = 16_384
# Tokens that a window must share with a side before it counts as agreeing.
AGREE = 8
# Rows whose tokens are handed back together.
SLICE_ROWS = 500


class ByteBpe:
    """A byte-level BPE vocabulary with one special token, the end of text."""

    def __init__(self, ranks_file: str, piece_chars: int = PIECE_CHARS, threads: int = 2):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
        self.end = len(ranks)
        self.tokens = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: self.end}
        )
        self.sizes = np.zeros(self.end + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.sizes[self.end] = len(END_OF_TEXT)
        self.piece_chars, self.threads = piece_chars, threads

    def _encode(self, text: str) -> np.ndarray:
        return np.asarray(self.tokens.encode(text, allowed_special="all"), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        if len(text) <= self.piece_chars:
            return self._encode(text)
        n = 1 << (-(-len(text) // self.piece_chars) - 1).bit_length()
        cuts = [len(text) * i // n for i in range(n + 1)]
        pieces = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        ids = [np.asarray(x, np.uint32) for x in self.tokens.encode_batch(pieces, num_threads=self.threads, allowed_special="all")]
        raw = [p.encode() for p in pieces]
        while len(ids) > 1:
            ids = [self._join(*ids[i : i + 2], *raw[i : i + 2]) for i in range(0, len(ids), 2)]
            raw = [raw[i] + raw[i + 1] for i in range(0, len(raw), 2)]
        return ids[0]

    def _join(self, left: np.ndarray, right: np.ndarray, left_raw: bytes, right_raw: bytes) -> np.ndarray:
        """Tokens of both sides' text, from the tokens of each side."""
        left_at = np.concatenate([[0], np.cumsum(self.sizes[left])])
        right_at = np.concatenate([[0], np.cumsum(self.sizes[right])]) + len(left_raw)
        reach = 64
        while True:
            a, b = max(0, len(left_raw) - reach), min(len(right_raw), reach)
            while a > 0 and left_raw[a] & 0xC0 == 0x80:  # not inside a character
                a -= 1
            while b < len(right_raw) and right_raw[b] & 0xC0 == 0x80:
                b += 1
            window = self._encode((left_raw[a:] + right_raw[:b]).decode())
            at = np.concatenate([[0], np.cumsum(self.sizes[window])]) + a
            head = (0, 0) if a == 0 else self._agreement(left, left_at, window, at, a, len(left_raw))
            tail = (len(window), len(right)) if b == len(right_raw) else self._agreement(
                window, at, right, right_at, len(left_raw), len(left_raw) + b
            )
            if head and tail and head[1] <= tail[0]:
                return np.concatenate([left[: head[0]], window[head[1] : tail[0]], right[tail[1] :]])
            reach *= 2

    @staticmethod
    def _agreement(x, x_at, y, y_at, start: int, end: int) -> tuple[int, int] | None:
        """Where ``x`` may give way to ``y``: the middle of ``AGREE`` tokens that both have at the same places."""
        i0, i1 = np.searchsorted(x_at, [start, end], "left")
        at = x_at[i0:i1]
        j = np.minimum(np.searchsorted(y_at, at), len(y) - 1)
        i = np.arange(i0, i0 + len(at))
        ok = i < len(x)
        same = ok & (y_at[j] == at) & (x[np.minimum(i, len(x) - 1)] == y[j])
        if len(same) < AGREE:
            return None
        runs = np.convolve(same, np.ones(AGREE, int), "valid") == AGREE
        found = np.flatnonzero(runs)
        if not len(found):
            return None
        k = found[len(found) // 2] + AGREE // 2  # far from either end, where a cut may show
        return int(i[k]), int(j[k])

    def decode(self, ids) -> str:
        return self.tokens.decode_bytes(list(map(int, ids))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(ranks_file: str) -> ByteBpe:
    return ByteBpe(ranks_file)


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the text's tokens; a null text has none.

    ``ranks_file`` is read on every executor; unset, it is the byte-level
    vocabulary of the folder that TOKENIZER_DIR names there.  Every row gives
    one row, and a column named ``token_ids`` is replaced.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(ranks_file or default_ranks_file())
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):  # bounds the ids held at a time
                rows = batch.iloc[at : at + SLICE_ROWS].copy()
                rows["token_ids"] = [bpe.encode(x).astype(np.int32) for x in rows[text].fillna("")]
                yield rows

    docs = docs.drop("token_ids")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(encode, f"{fields}, token_ids array<int>")


def token_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """Key, number of tokens and SHA-256 digests of the ids and of the text decoded from them.

    The ids are digested as little-endian unsigned 32-bit integers.  Equal
    digests of a text and of its decoded form show a lossless round trip.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(ranks_file or default_ranks_file())
        for rows in batches:
            ids = [bpe.encode(x) for x in rows[text].fillna("")]
            yield pd.DataFrame({
                key: rows[key],
                "n_tokens": [len(x) for x in ids],
                "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids],
            })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
