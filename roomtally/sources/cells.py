"""Vectorized parsing of CSV records with varying field counts.

Arrow requires every record to have the same number of fields. For ragged input, fields are first
counted per record with NumPy, and records with the same field count are then parsed together.
"""

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

_QUOTE, _CARRIAGE_RETURN, _LINE_FEED = b'"\r\n'


def _parse_fixed_length_records(
    data: pa.Buffer, num_fields: int, num_columns: int, delimiter: str
) -> pa.Table:
    """Parse records of exactly ``num_fields`` fields, truncated or null-padded to ``num_columns``."""
    names = [str(position) for position in range(max(num_fields, num_columns))]
    input_names = names[:num_fields]
    output_names = names[:num_columns]
    return arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(data) + 1, column_names=input_names
        ),
        arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            include_columns=output_names,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )


def _unquoted_separators(
    data: np.ndarray, separators: np.ndarray, delimiter: int
) -> np.ndarray:
    """Return the offsets of the delimiters and line endings that are outside quoted fields."""
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    # Only odd-length runs of quotes change the quote state. Such a run closes an open quoted
    # field, and opens one only at the start of a field.
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    at_field_start = np.isin(
        data[odd_runs - 1], (delimiter, _CARRIAGE_RETURN, _LINE_FEED)
    )
    run_indices = np.arange(len(odd_runs))
    last_reset_index = np.maximum.accumulate(np.where(at_field_start, -1, run_indices))
    is_unquoted = np.append(True, (run_indices - last_reset_index) % 2 == 0)
    separator_counts = np.diff(
        np.searchsorted(separators, odd_runs), prepend=0, append=len(separators)
    )
    return separators[np.repeat(is_unquoted, separator_counts)]


def _split_records(buffer: pa.Buffer, delimiter: int) -> tuple[pa.Array, np.ndarray]:
    """Return each record with its preceding line ending, and its field count (0 for empty lines)."""
    data = np.frombuffer(buffer, np.uint8)
    separators = np.flatnonzero((data == delimiter) | (data <= _CARRIAGE_RETURN))
    separators = separators[
        np.isin(data[separators], (delimiter, _CARRIAGE_RETURN, _LINE_FEED))
    ]
    separators = _unquoted_separators(data, separators, delimiter)
    line_ends = np.flatnonzero(data[separators] != delimiter)
    offsets = np.append(separators[line_ends], len(data))
    field_counts = np.diff(line_ends, append=len(separators)) * (np.diff(offsets) > 1)
    buffers = [None, pa.py_buffer(offsets), buffer]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(field_counts), buffers),
        field_counts,
    )


def parse_records(text: str, num_columns: int, delimiter: str) -> dict[int, pa.Table]:
    """Parse CSV text into tables of ``num_columns`` columns, keyed by the records' field count.

    Record order is preserved within each table. Empty fields become null.
    """
    data = pa.py_buffer(f"\n{text}".encode())
    try:
        return {
            num_columns: _parse_fixed_length_records(
                data, num_columns, num_columns, delimiter
            )
        }
    except pa.ArrowInvalid:
        records, field_counts = _split_records(data, ord(delimiter))
    return {
        count: _parse_fixed_length_records(
            records.filter(field_counts == count).buffers()[2],
            count,
            num_columns,
            delimiter,
        )
        for count in np.unique(field_counts[field_counts > 0]).tolist()
    }
