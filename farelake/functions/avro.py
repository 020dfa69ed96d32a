"""Arrow UDFs that encode and decode raw Avro records of nullable ints, doubles and strings.

Stock Spark has no ``to_avro`` or ``from_avro``. These UDFs use the same binary encoding and process
one field at a time, vectorized over an Arrow batch. Each field is the union ``[type, "null"]``.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUND_TRIP_ERROR = "a record does not decode back to its row"

# The first byte of a field is its zigzag-encoded union branch index.
_PRESENT = 0
_NULL = 2

# Maximum varint lengths that Avro allows.
_INT_BYTES = 5
_LONG_BYTES = 10

_AVRO_TYPES = {"int": "int", "double": "double", "string": "string"}


def avro_schema(schema: StructType, name: str = "trip") -> dict:
    """Return the Avro schema of the records, for the topic's other producers and consumers."""
    fields = [
        {"name": field.name, "type": [kind, "null"]}
        for field, kind in zip(schema, _kinds(schema))
    ]
    return {"type": "record", "name": name, "fields": fields}


def encode(schema: StructType, *columns: Column | str, verify: bool = False) -> Column:
    """Encode ``columns`` (default: the columns in ``schema``) as one Avro record per row.

    With ``verify``, evaluation fails if any record does not decode back to its input row.
    """
    kinds = _kinds(schema)

    @arrow_udf(BinaryType())
    def to_avro(*fields: pa.Array) -> pa.Array:
        parts = [
            part
            for field, kind in zip(fields, kinds)
            for part in _write_field(field, kind)
        ]
        records = pc.binary_join_element_wise(*parts, b"", null_handling="skip")
        if verify and not _records_match_fields(records, fields, kinds):
            raise ValueError(ROUND_TRIP_ERROR)
        return records

    return to_avro(*(columns or schema.names))


def decode(schema: StructType, column: Column | str) -> Column:
    """Decode a record to a struct, or null if it is null, truncated or malformed. Trailing bytes are ignored."""
    kinds, names = _kinds(schema), schema.names

    @arrow_udf(schema)
    def from_avro(records: pa.Array) -> pa.Array:
        reader = _BatchReader(records)
        fields = [reader.field(kind) for kind in kinds]
        return pa.StructArray.from_arrays(fields, names, mask=pa.array(~reader.sound))

    return from_avro(column)


def _kinds(schema: StructType) -> list[str]:
    return [_AVRO_TYPES[field.dataType.simpleString()] for field in schema]


def _records_match_fields(
    records: pa.Array, fields: tuple[pa.Array, ...], kinds: list[str]
) -> bool:
    """Check that ``records`` decode exactly to ``fields``. Doubles are compared bitwise so NaN equals itself."""
    reader = _BatchReader(records)
    for field, kind in zip(fields, kinds):
        view_type = pa.int64() if kind == "double" else field.type
        if (
            not reader.field(kind)
            .cast(field.type)
            .view(view_type)
            .equals(field.view(view_type))
        ):
            return False
    return reader.sound.all()


def _write_field(values: pa.Array, kind: str) -> list[pa.Array]:
    """Encode a field as binary arrays to concatenate in order. Null values emit only the union branch byte."""
    null_mask = values.is_null().to_numpy(zero_copy_only=False)
    ones = np.ones(len(values), np.int32)
    branch = _build_binary_array(
        np.where(null_mask, _NULL, _PRESENT).astype(np.uint8), ones
    )
    if kind == "double":
        numbers = values.fill_null(0).to_numpy().astype("<f8")[~null_mask]
        return [
            branch,
            _build_binary_array(numbers.view(np.uint8), 8 * ones * ~null_mask),
        ]
    if kind == "int":
        return [branch, _write_varints(values, null_mask)]
    return [
        branch,
        _write_varints(pc.binary_length(values), null_mask),
        values.cast(pa.binary()),
    ]


def _write_varints(values: pa.Array, null_mask: np.ndarray) -> pa.Array:
    numbers = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = (numbers << 1) ^ (numbers >> 63)
    shifted = zigzag[:, None] >> (7 * np.arange(_INT_BYTES))
    byte_mask = shifted > 0
    byte_mask[:, 0] = ~null_mask
    varint_bytes = (shifted & 0x7F) | np.where(shifted > 0x7F, 0x80, 0)
    return _build_binary_array(
        varint_bytes[byte_mask].astype(np.uint8), byte_mask.sum(axis=1)
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class _BatchReader:
    """Vectorized reader with one cursor per record. ``sound`` flags the records with no decoding error so far."""

    def __init__(self, records: pa.Array):
        records = records.fill_null(b"").cast(pa.large_binary())
        _, offsets_buffer, data = records.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            records.offset : records.offset + len(records) + 1
        ]
        # Pad the buffer so that a fixed-width read at the end of the last record stays in bounds.
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.sound = np.ones(len(records), bool)

    def field(self, kind: str) -> pa.Array:
        branch = self.data[self._advance(self.sound.astype(np.int64))]
        self.sound &= (branch == _PRESENT) | (branch == _NULL)
        present = self.sound & (branch == _PRESENT)
        if kind == "double":
            starts = self._advance(8 * present)
            return pa.array(
                self.data[starts[:, None] + np.arange(8)].view("<f8").ravel(),
                mask=~present,
            )
        if kind == "int":
            numbers = self._varints(present, _INT_BYTES)
            self.sound &= numbers == numbers.astype(np.int32)
            return pa.array(numbers.astype(np.int32), mask=~present)
        return self._texts(present)

    def _advance(self, widths: np.ndarray) -> np.ndarray:
        """Advance by ``widths`` bytes and return the previous offsets. An out-of-bounds read invalidates its record."""
        self.sound &= (widths >= 0) & (widths <= self.end - self.at)
        starts = self.at
        self.at = starts + np.where(self.sound, widths, 0)
        return starts

    def _varints(self, present: np.ndarray, max_bytes: int) -> np.ndarray:
        zigzag = np.zeros(len(present), np.uint64)
        has_more = present.copy()
        for index in range(max_bytes):
            if not has_more.any():
                break
            byte = self.data[self._advance(has_more.astype(np.int64))] * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            has_more &= self.sound & (byte > 0x7F)
        self.sound &= ~has_more
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _texts(self, present: np.ndarray) -> pa.Array:
        starts = self._advance(self._varints(present, _LONG_BYTES))
        # View the buffer as alternating strings and gaps, then take only the strings.
        offsets = np.column_stack([starts, self.at]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        raw_strings = slices.take(
            pa.array(np.arange(0, len(offsets), 2), mask=~(present & self.sound))
        )
        try:
            return raw_strings.cast(pa.string())
        except pa.ArrowInvalid:
            decoded = [_try_decode_utf8(text) for text in raw_strings.to_pylist()]
            self.sound &= ~present | np.array([text is not None for text in decoded])
            return pa.array(decoded, pa.string())


def _try_decode_utf8(text: bytes | None) -> str | None:
    try:
        return None if text is None else text.decode()
    except UnicodeDecodeError:
        return None
