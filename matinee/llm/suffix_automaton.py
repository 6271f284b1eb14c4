"""Build a word-level suffix automaton (Blumer et al., 1985) over passages and compute matching statistics against it."""

from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.arrays import list_lengths

ArrowColumn = pa.Array | pa.ChunkedArray

ROOT = 0

# Two symbols are reserved: a separator after each reference passage, and a placeholder for out-of-vocabulary words.
N_SPECIAL_SYMBOLS = 2


def _words(passages: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    word_lists = pc.split_pattern(
        (
            passages.combine_chunks()
            if isinstance(passages, pa.ChunkedArray)
            else passages
        ),
        " ",
    )
    return word_lists.flatten(), list_lengths(word_lists)


def _build_automaton(
    symbols: list[int],
) -> tuple[dict[int, dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link, longest string length, and first end position of that string.

    State i is reached by the first i symbols, and clones are numbered after these states. Most states only transition
    to the next state, so transition tables are created lazily, when a suffix link or a clone needs one.
    """
    links = [-1] + [ROOT] * len(symbols)
    lengths = list(range(len(symbols) + 1))
    transitions, first_ends = {}, [0, *lengths[:-1]]
    for new_state, symbol in enumerate(symbols, 1):
        state = links[new_state - 1]
        while state >= 0:
            if (outgoing := transitions.get(state)) is None:
                outgoing = transitions[state] = {symbols[state]: state + 1}
            if (target := outgoing.setdefault(symbol, new_state)) != new_state:
                break
            state = links[state]
        else:
            continue
        if lengths[target] == (length := lengths[state] + 1):
            links[new_state] = target
            continue
        clone = len(links)
        transitions[clone] = (
            transitions[target].copy()
            if target in transitions
            else {symbols[target]: target + 1}
        )
        links.append(links[target])
        lengths.append(length)
        first_ends.append(first_ends[target])
        links[new_state] = links[target] = clone
        while (
            state >= 0
            and (outgoing := transitions.get(state))
            and outgoing.get(symbol) == target
        ):
            outgoing[symbol] = clone
            state = links[state]
    return transitions, links, lengths, first_ends


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, using about 50 bytes per word.

    ``owners`` holds, for each state, the smallest id of a document that contains the state's strings.
    """

    vocabulary: pa.Array
    move_keys: np.ndarray
    move_targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, reference: pa.Table) -> Self:
        """Build from a non-empty table of ``doc_id`` and ``passage`` (words joined by single spaces, as bytes)."""
        reference = reference.sort_by("doc_id")
        words, sizes = _words(reference["passage"])
        encoded = pc.dictionary_encode(words)
        symbols = np.insert(
            np.asarray(encoded.indices), sizes.cumsum(), len(encoded.dictionary)
        )
        transitions, links, lengths, first_ends = _build_automaton(symbols.tolist())

        explicit_states = np.fromiter(transitions, np.intp)
        implicit_states = np.setdiff1d(
            np.arange(len(symbols)), explicit_states, assume_unique=True
        )
        states = np.append(
            implicit_states,
            explicit_states.repeat(
                np.fromiter(map(len, transitions.values()), np.intp)
            ),
        )
        labels = np.append(
            symbols[implicit_states],
            np.fromiter(chain.from_iterable(transitions.values()), np.int32),
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions.values())), np.int32
        )
        keys = states * (len(encoded.dictionary) + N_SPECIAL_SYMBOLS) + labels
        targets = np.append(implicit_states.astype(np.int32) + 1, targets)
        order = np.argsort(keys)
        first_doc_ids = np.asarray(reference["doc_id"]).repeat(sizes + 1)[first_ends]
        return cls(
            encoded.dictionary,
            keys[order],
            targets[order],
            *np.array([links, lengths], np.int32),
            first_doc_ids,
        )

    def matching_statistics(
        self, passages: ArrowColumn, doc_ids: ArrowColumn
    ) -> np.ndarray:
        """Return, for each word, the length of the longest match ending there with a document that has a smaller id.

        All passages traverse the automaton in lockstep, so each step takes only a few vectorized operations.
        """
        (words, sizes), doc_ids = _words(passages), np.asarray(doc_ids)
        n_symbols = len(self.vocabulary) + N_SPECIAL_SYMBOLS
        symbols = np.asarray(
            pc.index_in(words, self.vocabulary).fill_null(n_symbols - 1)
        )
        statistics = np.zeros(len(symbols), np.int32)
        stops = sizes.cumsum()
        positions = stops - sizes
        states = np.full(len(sizes), ROOT)
        match_lengths = np.zeros(len(sizes), np.int32)
        while len(positions):
            keys = states * np.int64(n_symbols) + symbols[positions]
            transition_indices = np.searchsorted(self.move_keys, keys).clip(
                max=len(self.move_keys) - 1
            )
            targets = self.move_targets[transition_indices]
            can_extend = (self.move_keys[transition_indices] == keys) & (
                self.owners[targets] < doc_ids
            )
            # On a mismatch, follow the suffix link and retry the same word, unless already at the root.
            should_advance = can_extend | (states == ROOT)
            fallbacks = self.links[states].clip(min=ROOT)
            states = np.where(can_extend, targets, fallbacks)
            match_lengths = np.where(
                can_extend, match_lengths + 1, self.lengths[fallbacks]
            )
            statistics[positions] = match_lengths
            positions = positions + should_advance
            if not (is_active := positions < stops).all():
                cursors = positions, stops, states, match_lengths, doc_ids
                positions, stops, states, match_lengths, doc_ids = (
                    values[is_active] for values in cursors
                )
        return statistics
