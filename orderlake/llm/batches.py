"""Working on texts inside a task, a few megabytes at a time, with Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderlake.llm.columns import sanitize_text
from orderlake.llm.shipping import ship_package

SLICE_BYTES = 2 << 20


def map_texts(
    frame: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    added: str,
    column: str = "text",
) -> DataFrame:
    """Replace a text column by the columns ``added`` (in DDL) that ``compute`` makes of it. Null is the empty text."""
    ship_package(frame.sparkSession)
    carried = [field for field in frame.schema if field.name != column]
    schema = StructType(carried + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, column):
            yield pa.record_batch(
                [*part.drop_columns(column).columns, *compute(part[column])],
                names=schema.names,
            )

    return frame.withColumn(column, sanitize_text(column)).mapInArrow(run, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text. A text is never cut."""
    for batch in batches:
        for start, end in find_key_runs(
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def find_key_runs(*keys: np.ndarray) -> list[tuple[int, int]]:
    """Where each stretch of rows that are equal in all ``keys`` starts and ends."""
    changes = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    return list(pairwise([0, *changes.tolist(), len(keys[0])])) if len(keys[0]) else []


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(pieces: Sequence[np.ndarray]) -> pa.Array:
    """One or more arrays as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(piece) for piece in pieces]), np.concatenate(pieces)
    )


class DictionaryEncodedWords(NamedTuple):
    """The words of several texts. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        """The codes of each text."""
        return [self.codes[start:end] for start, end in pairwise(self.bounds.tolist())]


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split at ASCII white space. What is costly for a word can then be done once for each distinct word."""
    pieces = pc.ascii_split_whitespace(texts)
    filled = pc.binary_length(pieces.values).to_numpy() > 0
    words = pieces.values.filter(filled).dictionary_encode()
    return DictionaryEncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(filled)[pieces.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one mapping of unsigned 64-bit numbers that looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
