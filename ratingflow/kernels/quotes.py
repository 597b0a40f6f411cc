"""Track CSV quote state across lines, so that parsing can start at any line of a file."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# As in ``functions.csv_text``, a quote is special only in a field that starts with one.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_UNQUOTED_REST = r'(?:[^",][^,]*)?,'
_OPENS = rf'(?:(?:"{_QUOTED_TEXT}")?{_UNQUOTED_REST})*"{_QUOTED_TEXT}'
_ENDS_QUOTED = rf"\A{_OPENS}\z", rf'\A{_QUOTED_TEXT}(?:"{_UNQUOTED_REST}{_OPENS})?\z'


def group_by_split(
    batches: Iterable[pa.RecordBatch], *cols: str
) -> Iterator[tuple[tuple, Iterator[pa.Array]]]:
    """Group consecutive ``(file, start, line, *cols)`` rows by input split.

    Yield each split's ``(file, start, *cols)`` key and an iterator over arrays of its lines.
    """

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in filter(len, batches):
            files = batch["file"].to_numpy()
            starts = batch["start"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1]))
                + 1
            )
            for begin, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(
                    batch[name][begin].as_py() for name in ("file", "start", *cols)
                ), batch["line"][begin:end]

    return (
        (split, (lines for _, lines in group))
        for split, group in groupby(iter_chunks(), lambda chunk: chunk[0])
    )


def ends_inside_quotes(lines: pa.Array, starts_quoted: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside quotes, with one row per initial quote state in ``starts_quoted``."""
    from_outside, from_inside = (
        np.asarray(pc.match_substring_regex(lines, pattern)) for pattern in _ENDS_QUOTED
    )
    # Each line preserves the quote state, toggles it, or resets it regardless of its previous value.
    toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset >= 0,
            (from_outside ^ toggled)[last_reset],
            starts_quoted[:, None],
        )
        ^ toggled
    )
