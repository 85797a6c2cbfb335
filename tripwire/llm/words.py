"""The distinct words of a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words (runs of letters, in lower case) of all texts, the
    number of each word in the texts' order, and where each text's words end.
    Null texts have no words."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    lists = pc.split_pattern(pc.utf8_trim(letters, " "), " ")
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()


def sums_per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of `values` up to each of `ends`."""
    running = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
    return running[ends] - running[np.append(0, ends[:-1])]
