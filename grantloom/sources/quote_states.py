"""Track quote state across lines within a task. Operates only on flags, never on line text."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# `open` is whether the line ends inside a quoted field. `ended` is the number of records completed
# earlier in the split, or null if the line is itself a complete record.
_STATE = "struct<open:boolean,ended:long>"
STATES = f"if_outside {_STATE}, if_inside {_STATE}, on_top boolean"


def follow_splits(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield each line's quote state for both cases: its split starts outside or inside quotes.

    Lines must arrive in order. Each has a split ID and two flags: whether it leaves a quote open
    when it starts outside a quoted field, and when it starts inside one. ``on_top`` marks the first
    line of each split.
    """
    current_split, trackers = None, []
    for batch in batches:
        split_ids, *transitions = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        boundaries = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
        for indices in np.split(np.arange(len(split_ids)), boundaries):
            is_split_start = np.zeros(len(indices), bool)
            if split_ids[indices[0]] != current_split:
                current_split, trackers = split_ids[indices[0]], [
                    _QuoteStateTracker(False),
                    _QuoteStateTracker(True),
                ]
                is_split_start[0] = True
            states = [
                tracker.follow(*(flags[indices] for flags in transitions))
                for tracker in trackers
            ]
            yield pa.StructArray.from_arrays(
                [*states, pa.array(is_split_start)],
                ["if_outside", "if_inside", "on_top"],
            )


class _QuoteStateTracker:
    def __init__(self, in_quotes: bool):
        self._inside, self._ended = in_quotes, 0

    def follow(self, from_outside: np.ndarray, from_inside: np.ndarray) -> pa.Array:
        """Advance through a batch of lines and return the quote state of each.

        Each line preserves the state, toggles it, or resets it to a fixed value. The state carried
        into the batch is treated as an initial reset.
        """
        outside, inside = (
            np.append(self._inside, flags) for flags in (from_outside, from_inside)
        )
        toggle_parity = np.logical_xor.accumulate(outside & ~inside)
        last_reset = np.maximum.accumulate(
            np.arange(len(outside)) * (outside == inside)
        )
        is_open = outside[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity
        open_before = is_open[:-1]
        open_after = is_open[1:]
        record_counts = self._ended + np.cumsum(~open_after)
        self._inside, self._ended = open_after[-1], record_counts[-1]
        records_before = pa.array(
            record_counts - ~open_after, mask=~open_before & ~open_after
        )
        return pa.StructArray.from_arrays(
            [open_after, records_before], ["open", "ended"]
        )
