"""Hashed words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd constant near 2^64 / golden ratio


def hashed_words(texts: list[str | bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and the number of words of each text.

    Words are runs of non-blank characters with A-Z lower-cased; blanks are
    ASCII white space. A null text has no words; bytes are UTF-8.
    """
    words = [(t if isinstance(t, bytes) else t.encode()).lower().split() if t else [] for t in texts]
    flat = np.empty(sum(map(len, words)), dtype=object)
    flat[:] = list(chain.from_iterable(words))
    codes, distinct = pd.factorize(flat)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    return hashes[codes], np.fromiter(map(len, words), np.int64, len(words))


def pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-dependent hash of two hash arrays."""
    mixed = (left ^ (left >> np.uint64(29))) * MIX + right
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


def by_size(batch: pd.DataFrame, text_col: str = "text", max_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch into row ranges of at most ``max_chars`` characters (or one row), to bound memory."""
    ends = batch[text_col].str.len().fillna(0).cumsum().to_numpy()
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_chars, "right")))
        yield batch.iloc[start:stop]
        start = stop
