"""Convert texts to sets of word n-grams (shingles), represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.batches import hash_strings, splitmix64, split_words


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that the shingle of a text with fewer than `width` words does not extend into the next text.
    hashes = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(words.bounds[1:], width - 1),
        0,
    )
    shingles = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles + hashes[offset : offset + len(shingles)])
    sets = []
    for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        padded_start = start + text_index * (width - 1)
        n_shingles = max(end - start - width + 1, end > start)
        sorted_hashes = np.sort(
            shingles[padded_start : padded_start + n_shingles].view(np.int64)
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets
