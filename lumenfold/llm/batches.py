"""Arrow batches inside tasks: bounded slices, raw bytes, words and whole groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumenfold.functions import sql
from lumenfold.llm.workers import as_task, prepare_workers

WHITESPACE = b" \t\n\v\f\r"

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


def _to_record_batches(columns: Columns, schema: pa.Schema) -> list[pa.RecordBatch]:
    return pa.Table.from_arrays(list(columns), schema=schema).to_batches()


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``work`` on each partition; it yields columns in the order of ``schema``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in as_task(work(batches)):
            yield from _to_record_batches(columns, arrow_schema)

    return rows.mapInArrow(run, schema)


def map_batches_with_passthrough(
    rows: DataFrame,
    inputs: Mapping[str, Column],
    work: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[pa.RecordBatch | pa.Table, Columns]]
    ],
    schema: str,
    replaced: str,
) -> DataFrame:
    """Put the columns ``schema`` in the place of the column ``replaced`` and any of their names.

    ``work`` finds ``inputs`` in a partition's batches, and yields stretches of those batches, each
    with its new columns. All other columns ride along, whatever they are called.
    """
    added = StructType.fromDDL(schema)
    others = rows.drop(replaced, *added.names).columns
    riders = {
        f"_{i}": F.col(sql.quote_identifier(name)) for i, name in enumerate(others)
    }
    given = rows.select(
        *(column.alias(name) for name, column in (riders | dict(inputs)).items())
    )
    names = list(riders)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for stretch, new in work(batches):
            yield *stretch.select(names).columns, *new

    result = StructType(given.select(names).schema.toNullable().fields + added.fields)
    return map_batches(given, extend, result.toDDL()).toDF(*others, *added.names)


def with_text_columns(
    rows: DataFrame,
    text: str,
    work: Callable[[TextBuffer], Columns],
    schema: str,
    max_bytes: int,
) -> DataFrame:
    """Append what ``work`` derives from about ``max_bytes`` of the column ``text`` at a time.

    The new columns take the place of any others of the same names.
    """
    prepare_workers(rows.sparkSession)
    added = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added)
    others = rows.drop(*added.names).schema
    positions = [i for i, name in enumerate(rows.columns) if name in others.names]
    text_position = rows.columns.index(text)
    renamed = rows.toDF(*map("c{}".format, range(len(rows.columns))))

    def extend(batch: pa.RecordBatch, texts: TextBuffer) -> pa.Table:
        new = pa.Table.from_arrays(list(work(texts)), schema=arrow_schema)
        kept = batch.select(positions)
        return pa.table(
            [*kept.columns, *new.columns], [*kept.schema.names, *new.schema.names]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in as_task(
            starmap(extend, iter_text_slices(batches, text_position, max_bytes))
        ):
            yield from table.to_batches()

    fields = [renamed.schema[i] for i in positions] + added.fields
    return renamed.mapInArrow(run, StructType(fields)).toDF(*others.names, *added.names)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of several runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element starts a run of equal keys."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """A number for each element, counting the distinct values in order of appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def first_occurrence_mask(numbers: np.ndarray) -> np.ndarray:
    """Whether each element of a result of :func:`numbered` is the first with its value."""
    return run_start_mask(np.maximum.accumulate(numbers))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most; a larger element stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit numbers that spreads every bit: SplitMix64's finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings laid end to end. A null string is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """The bytes of a string or binary column."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> TextBuffer:
        """The bytes of each row of an array."""
        data = np.ascontiguousarray(rows).reshape(-1).view(np.uint8)
        return cls(data, np.arange(len(rows) + 1) * rows[:1].nbytes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.offsets.tolist()
        return (
            self.data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes of each string."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The string that each position of ``data`` lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def substrings(self, starts: np.ndarray, lengths: np.ndarray) -> TextBuffer:
        """Stretches of ``data`` that are short and of similar lengths."""
        longest = lengths.max(initial=1)
        padded = np.append(self.data, np.zeros(longest, np.uint8))
        rows = np.lib.stride_tricks.sliding_window_view(padded, longest)[starts]
        return TextBuffer(
            rows[np.arange(longest) < lengths[:, None]], lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """The same strings as an Arrow array, without a copy."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Slices of whole rows with up to ``max_bytes`` in ``column``, each with those bytes."""
    for batch in batches:
        if batch.num_rows:
            for part in slice_by_size(
                TextBuffer.of(batch.column(column)).lengths, max_bytes
            ):
                yield batch[part], TextBuffer.of(batch.column(column)[part])


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts, as numbers in a vocabulary of their own."""

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: TextBuffer, separators: bytes, lower: bool = True
    ) -> EncodedWords:
        """Split at the ASCII bytes ``separators``, after lower-casing A-Z unless told not to.

        ``starts`` and ``ends`` are positions in ``texts.data``; ``counts`` has one entry per text.
        """
        content = texts.data.tobytes().lower() if lower else texts.data.tobytes()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(content.translate(is_word_byte), bool)
        continues = np.zeros(len(inside) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[texts.offsets] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        letters = np.frombuffer(content.translate(None, separators), np.uint8)
        encoded = (
            TextBuffer(letters, lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        counts = np.diff(np.searchsorted(starts, texts.offsets))
        return cls(encoded.indices.to_numpy(), encoded.dictionary, starts, ends, counts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_bytes: int
) -> Iterator[pa.Table]:
    """Cut rows that are sorted by ``key`` at the first change of key after about ``n_bytes``."""
    held, room, last_key = [], n_bytes, None
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        is_cut = run_start_mask(keys)
        row_bytes = batch.nbytes / len(keys)
        is_cut[0] = keys[0] != last_key
        cuts, start = np.flatnonzero(is_cut), 0
        while (i := np.searchsorted(cuts, start + room / row_bytes)) < len(cuts):
            yield pa.Table.from_batches(
                [*held, batch[start : cuts[i]]]
            ).combine_chunks()
            held, room, start = [], n_bytes, cuts[i]
        held.append(batch[start:])
        room = room - row_bytes * (len(keys) - start)
        last_key = keys[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
