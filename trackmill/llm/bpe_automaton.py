"""Byte-pair encoding as a deterministic finite automaton (Berglund, Martens and van der Merwe, 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the sequences that the merges produce. It starts
as one state with a self-loop for every byte. Each merge ``left + right`` then adds a gadget: a transition for the
merged token parallel to every path ``left, right``, and a new target state for ``left`` that copies the old one
without its transition on ``right``.

All transitions with the same label share a target, so a state is defined by its missing transitions. The columns of the
transition table are ordered so that the tokens a gadget removes (``right`` and every token that later merges build by
appending to it) form one contiguous range, a *gap*. The table therefore has one entry per merge, not per token pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from trackmill.llm.arrays import Ragged, lengths_to_offsets

NONE = -1
START = 0

# Token ids: (left, right, merged).
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Transitions:
    """The compressed transition table. State ``n`` is added by merge ``n`` (1-based).

    The successive target states of a token share a ``row``. Each state excludes the gaps added to that row by its own
    or earlier merges, plus everything excluded by its ``fallback``, the token's first target state.
    """

    target: np.ndarray
    column: np.ndarray
    row: np.ndarray
    fallback: np.ndarray
    gap_start: np.ndarray
    gap_end: np.ndarray
    gap_since: np.ndarray

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or :data:`NONE` if there is no such transition."""
        next_states = self.target[tokens]
        pending = np.flatnonzero(states != START)
        states = states[pending]
        while len(pending):
            cells = self.row[states] + self.column[tokens[pending]]
            gaps = self.gap_start.searchsorted(cells, "right") - 1
            is_missing = (cells < self.gap_end[gaps]) & (self.gap_since[gaps] <= states)
            next_states[pending[is_missing]] = NONE
            states = self.fallback[states]
            is_pending = ~is_missing & (states != START)
            pending = pending[is_pending]
            states = states[is_pending]
        return next_states


@dataclass(frozen=True)
class LabelTree:
    """A trie of transition labels, used to find the tokens that match the next bytes of a word.

    The child of ``node`` for ``byte`` is the index of ``256 * node + byte`` in ``edges``; the root is :data:`NONE`.
    """

    edges: pd.Index
    longest_label: np.ndarray
    shorter_label: np.ndarray

    @classmethod
    def of(cls, labels: Sequence[bytes], tokens: Sequence[int]) -> "LabelTree":
        nodes = {}
        longest = []
        shorter = np.full(len(labels), NONE, np.int32)
        for token in sorted(tokens, key=lambda token: len(labels[token])):
            node = best_match = NONE
            for byte in labels[token]:
                node = nodes.setdefault(256 * node + byte, len(nodes))
                if node == len(longest):
                    longest.append(best_match)
                best_match = longest[node]
            shorter[token], longest[node] = best_match, token
        return cls(pd.Index(list(nodes)), np.array(longest, np.int32), shorter)

    def longest_matches(self, words: Ragged) -> np.ndarray:
        """Return the longest token that starts at each byte position and does not cross a word boundary."""
        matches = np.full(len(words.values), NONE, np.int32)
        starts = np.arange(len(matches))
        ends = np.repeat(words.offsets[1:], words.lengths)
        nodes, depth = np.full(len(matches), NONE), 0
        while len(starts):
            nodes = self.edges.get_indexer(256 * nodes + words.values[starts + depth])
            found = np.flatnonzero(nodes != NONE)
            matches[starts[found]] = self.longest_label[nodes[found]]
            depth += 1
            active = found[starts[found] + depth < ends[found]]
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return matches


@dataclass(frozen=True)
class Automaton:
    """A BPE automaton compiled from merge rules; ``labels`` holds each token's bytes."""

    labels: pa.Array
    transitions: Transitions
    tree: LabelTree

    def encode(self, words: Ragged) -> Ragged:
        """Tokenize each word by finding its unique accepted path through the automaton.

        The search is vectorized across words: each takes the longest valid token and backtracks if there is none. Every
        prefix has a single accepted path, so no position is reached twice and the cost is linear in word length.
        """
        longest = self.tree.longest_matches(words)
        label_lengths = Ragged.from_binary(self.labels).lengths
        state_at = np.full(len(longest), START, np.int32)
        incoming, outgoing = np.full((2, len(longest)), NONE, np.int32)

        is_nonempty = words.lengths > 0
        pos = words.offsets[:-1][is_nonempty]
        ends = words.offsets[1:][is_nonempty]
        tokens = longest[pos]
        while len(pos):
            must_backtrack = tokens == NONE
            tokens = np.where(must_backtrack, incoming[pos], tokens)
            pos = pos - must_backtrack * label_lengths[tokens]
            next_states = self.transitions.step(state_at[pos], tokens)
            can_advance = ~must_backtrack & (next_states != NONE)
            outgoing[pos] = np.where(can_advance, tokens, NONE)
            pos = pos + can_advance * label_lengths[tokens]

            is_active = pos < ends
            advanced = np.flatnonzero(can_advance & is_active)
            state_at[pos[advanced]], incoming[pos[advanced]] = (
                next_states[advanced],
                tokens[advanced],
            )
            pos, ends = pos[is_active], ends[is_active]
            tokens = np.where(
                can_advance[is_active],
                longest[pos],
                self.tree.shorter_label[tokens[is_active]],
            )
        return Ragged(outgoing, words.offsets).filtered(outgoing != NONE)

    def decode(self, tokens: Ragged) -> Ragged:
        """Decode each token sequence to bytes, skipping out-of-vocabulary ids."""
        valid_tokens = tokens.filtered(
            (tokens.values >= 0) & (tokens.values < len(self.labels))
        )
        return Ragged.from_binary(self.labels.take(valid_tokens.values)).joined(
            valid_tokens.offsets
        )


def compile_merges(labels: Sequence[bytes], merges: Sequence[Merge]) -> Automaton:
    """Build the automaton from the token labels and the merges, given in priority order."""
    byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
    if len(byte_tokens) != 256:
        raise ValueError("the vocabulary needs one token for every byte")
    defined_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or merged in defined_tokens
        ):
            raise ValueError(
                f"the merge into {labels[merged]!r} comes before its parts, or repeats a token"
            )
        defined_tokens.add(merged)

    transitions, middle_states = _add_gadgets(len(labels), merges)
    # A merge never applies if earlier merges prevent its two tokens from being adjacent; its token is then unreachable.
    is_applicable = (
        transitions.step(
            middle_states, np.array([right for _, right, _ in merges], int)
        )
        != NONE
    )
    reachable_tokens = set(byte_tokens)
    for (left, right, merged), applies in zip(merges, is_applicable):
        if applies and left in reachable_tokens and right in reachable_tokens:
            reachable_tokens.add(merged)
    return Automaton(
        pa.array(labels, pa.binary()),
        transitions,
        LabelTree.of(labels, sorted(reachable_tokens)),
    )


def _add_gadgets(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[Transitions, np.ndarray]:
    """Return the final transition table and, per merge, the state between its two tokens when its gadget was added."""
    column, gap_widths = _lay_out_columns(n_tokens, merges)
    target = [START] * n_tokens
    first_target = [START] * n_tokens
    row = [0]
    fallback = [START]
    gaps = [(NONE, NONE, START)]
    middle_states = []
    for state, ((left, right, merged), width) in enumerate(zip(merges, gap_widths), 1):
        middle_states.append(target[left])
        target[merged] = first_target[merged] = target[right]
        target[left] = state
        row.append(left * n_tokens)
        fallback.append(first_target[left])
        gaps.append(
            (row[state] + column[right], row[state] + column[right] + width, state)
        )
    # The gap of a merge that never applies can be nested in an earlier merge's gap.
    starts, ends, since = np.array(sorted(gaps, key=lambda gap: gap[0])).T
    is_new = np.append(True, starts[1:] >= np.maximum.accumulate(ends)[:-1])
    tables = map(
        np.array,
        (target, column, row, fallback, starts[is_new], ends[is_new], since[is_new]),
    )
    return Transitions(*tables), np.array(middle_states, int)


def _lay_out_columns(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the width of each merge's gap.

    Columns follow a preorder traversal in which each merged token is a child of its left token, latest merge first.
    """
    subtree_sizes = [1] * n_tokens
    offset_from_parent = {}
    gap_widths = []
    for left, right, merged in reversed(merges):
        offset_from_parent[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        gap_widths.append(subtree_sizes[right])
    column = lengths_to_offsets(
        [
            0 if token in offset_from_parent else size
            for token, size in enumerate(subtree_sizes)
        ]
    )[:-1].tolist()
    for left, _, merged in merges:
        column[merged] = column[left] + offset_from_parent[merged]
    return column, gap_widths[::-1]
