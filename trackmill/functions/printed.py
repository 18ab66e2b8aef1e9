"""Compute the length of a built-in value's string representation without materializing it.

A list that references another list twice, nested 30 levels deep, pickles to 200 bytes but prints as gigabytes.
"""

from itertools import repeat
from typing import Any

_CONTAINERS = (dict, list, tuple, set, frozenset)
_MAX_BIGINT = 2**63 - 1
# The repr of a container in a reference cycle depends on the path to it, and there can be exponentially many paths.
_MAX_REPEATED_VISITS = 1 << 20


def printed_length(value: Any) -> int | None:
    """Return ``len(str(value))``, or None if the value is too large or has too many cyclic paths for Python to print."""
    try:
        length = (
            len(value) if isinstance(value, str) else _measure_printed_length(value)
        )
    except ValueError:
        return None
    return length if length <= _MAX_BIGINT else None


def _measure_printed_length(value: Any) -> int:
    """Compute the repr length by depth-first traversal, memoizing every node that does not lead to a cycle."""
    length_cache = {}
    ancestors = {}
    stack = [(value, False)]
    total = n_cycles = n_repeated_visits = 0
    while stack:
        node, children_visited = stack.pop()
        if children_visited:
            total_before, n_cycles_before = ancestors.pop(id(node))
            length_cache[id(node)] = (
                total - total_before if n_cycles == n_cycles_before else None
            )
        elif length := length_cache.get(id(node)):
            total += length
        elif id(node) in ancestors:
            total = total + len("[...]")
            n_cycles = n_cycles + 1
        elif isinstance(node, _CONTAINERS) and node:
            children = [*node, *node.values()] if isinstance(node, dict) else node
            n_repeated_visits += len(children) * (id(node) in length_cache)
            if n_repeated_visits > _MAX_REPEATED_VISITS:
                raise ValueError("the cycles cannot be unfolded")
            ancestors[id(node)] = total, n_cycles
            total += _count_punctuation(node, len(children))
            stack += [(node, True), *zip(children, repeat(False))]
        else:
            length_cache[id(node)] = len(repr(node))
            total += length_cache[id(node)]
    return total


def _count_punctuation(container: Any, n_entries: int) -> int:
    """Count the delimiter characters in a repr. Each entry adds two: a separator, or the brackets for the last one."""
    if isinstance(container, frozenset):
        return 2 * n_entries + len("frozenset()")
    return 2 * n_entries + (isinstance(container, tuple) and n_entries == 1)
