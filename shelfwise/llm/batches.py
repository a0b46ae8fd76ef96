"""Arrow batches of texts in pieces of bounded size, and words as fast byte strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

# ASCII letters in lower case and digits stay, as do all bytes of other characters; the rest separates words.
_ALNUM_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
# Only white space separates words; ASCII letters become lower case.
_BLANK_WORDS = bytes(c + 32 if 65 <= c <= 90 else 32 if c in b" \t\n\v\f\r" else c for c in range(256))


def alnum_words(text: bytes | None) -> list[bytes]:
    return text.translate(_ALNUM_WORDS).split() if text else []


def blank_words(text: bytes | None) -> list[bytes]:
    return text.translate(_BLANK_WORDS).split() if text else []


def small_batches(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 1 MB of the given text column, or one row if it is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def append_columns(df: DataFrame, text: str, ddl: str, compute: Callable[[list[bytes | None]], list]) -> DataFrame:
    """Add the columns of ``ddl``, computed from lists of the UTF-8 texts of column ``text``.

    ``compute`` returns one list or array a column. Columns of the same names are replaced.
    """
    added = StructType.fromDDL(ddl)
    kept = df.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(added)
        for batch in small_batches(batches, text):
            found = compute(batch.column(text).cast(pa.binary()).to_pylist())
            new = [pa.array(values, type=field.type) for values, field in zip(found, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
