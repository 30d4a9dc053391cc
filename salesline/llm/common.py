"""Helpers shared by the text operators: words, word hashes and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

#: Entries a worker keeps of what it has worked out for single words.
WORD_CACHE = 200_000

#: Bytes of a batch that a worker handles at once.
SLICE_BYTES = 2 << 20


class WordCache(dict):
    """``cache[word]`` computes a word's value once and keeps it while there is room.

    The room is a bound on memory only: a word that finds none is computed again.
    """

    def __init__(self, compute: Callable, room: int = WORD_CACHE):
        super().__init__()
        self.compute, self.room = compute, room

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) < self.room:
            self[word] = value
        return value


def word_hashes() -> WordCache:
    """64-bit hashes of words given as bytes; they are quick to compute again, so few are kept."""
    return WordCache(xxhash.xxh3_64_intdigest, WORD_CACHE // 4)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` word hashes; none if there are fewer words."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(out)]
    return mix(out)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as an empty one."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``most`` bytes, so that a worker holds few whole texts at once."""
    rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_batches(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply ``make()``'s function (a record batch to a dict of columns) to every batch, in slices.

    ``make`` runs once for each task, so that caches and loaded models last for it.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for whole in batches:
            for batch in slices(whole):
                columns = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := columns[f.name], pa.Array) and x.type == f.type
                     else pa.array(x, f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)
