"""Small helpers shared by operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes, with the first row of each.

    Only memory depends on the limit; a longer text forms a run of its own.
    """
    first = size = 0
    for row, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, texts[first:row]
            first, size = row, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]
