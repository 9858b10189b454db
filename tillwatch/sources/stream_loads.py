"""Naming scheme for stream loads. Each name encodes the load's range of epochs (micro-batch IDs).

Names sort by their first epoch. A load supersedes all other loads whose epoch range it contains,
so a compaction takes effect as soon as its folder appears.
"""

import re
from collections.abc import Iterable

STREAM_LOAD_PREFIX = "stream_"
COMPACTED_LOAD_GLOB = f"{STREAM_LOAD_PREFIX}*_to_*"

_LOAD_NAME_PATTERN = re.compile(rf"{STREAM_LOAD_PREFIX}(\d{{12}})(?:_to_(\d{{12}}))?")


def format_stream_load_name(epochs: range) -> str:
    """Return the load name for a range of epochs."""
    name = f"{STREAM_LOAD_PREFIX}{epochs[0]:012d}"
    return name if len(epochs) == 1 else f"{name}_to_{epochs[-1]:012d}"


def parse_load_epochs(loads: Iterable[str]) -> dict[str, range]:
    """Map each stream load name to its epoch range, ignoring non-stream loads."""
    matches = filter(None, map(_LOAD_NAME_PATTERN.fullmatch, loads))
    return {
        match[0]: range(int(match[1]), int(match[2] or match[1]) + 1)
        for match in matches
    }


def get_compacted_load_name(loads: Iterable[str]) -> str:
    """Return the name of the load that supersedes `loads` and any loads between them."""
    spans = parse_load_epochs(loads).values()
    return format_stream_load_name(
        range(min(span.start for span in spans), max(span.stop for span in spans))
    )


def find_superseded_loads(loads: Iterable[str]) -> set[str]:
    """Return the loads whose epoch range is contained in that of another load."""
    epochs = parse_load_epochs(loads)
    superseded = set()
    max_stop = 0
    for load in sorted(
        epochs, key=lambda load: (epochs[load].start, -epochs[load].stop)
    ):
        if epochs[load].stop <= max_stop:
            superseded.add(load)
        max_stop = max(max_stop, epochs[load].stop)
    return superseded
