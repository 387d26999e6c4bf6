"""Chunked text processing for Python UDFs, keeping worker memory independent of batch size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_TARGET_BYTES = 1 << 19
_MAX_TEXTS_PER_CHUNK = 1024


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes. Spark strings may contain invalid bytes, which become U+FFFD."""
    return text.decode("utf-8", "replace")


def iter_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of about 512 KiB (at most 1,024 texts) without splitting a text."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_TARGET_BYTES or len(chunk) == _MAX_TEXTS_PER_CHUNK:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def apply_text_udf(chunk_fn: Callable[[list[bytes]], list], return_type: str) -> Column:
    """Apply ``chunk_fn`` to chunks of ``text`` in an Arrow UDF. It must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunk_results = [
            pa.array(chunk_fn(chunk), arrow_type) for chunk in iter_chunks(texts)
        ]
        return pa.chunked_array(chunk_results, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer does not copy the UDF into each filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(text_bytes())
