"""Words of many texts at once, each distinct one once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words, the word number at each place, and where each text ends.

    Words are parted by white space; null and empty texts have none.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    kept = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    coded = words.filter(real).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), kept[np.cumsum(pc.list_value_length(lists).to_numpy())]
