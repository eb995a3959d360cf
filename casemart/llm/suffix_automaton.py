"""A word-level suffix automaton over multiple documents (based on Blumer et al., 1985)."""

from __future__ import annotations

import pickle
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from casemart.llm.arrays import Words, offsets, run_indices

# Sentinel between passages. It equals no word, so matches cannot cross a passage boundary.
_SEPARATOR = -1
_UNKNOWN_WORD = -2


class SuffixAutomaton(NamedTuple):
    """Each state represents word sequences with the same end positions; state 0 is the empty one.

    Per state, ``lengths`` holds the length of its longest sequence, ``links`` its suffix link,
    ``sources`` the first document containing it, and ``degrees`` its out-degree. Per transition,
    ordered by state, ``labels`` holds an index into ``vocabulary`` and ``targets`` the next state.
    Storing these as arrays lets tasks use the automaton without rebuilding it.
    """

    vocabulary: pa.Array
    lengths: np.ndarray
    links: np.ndarray
    sources: np.ndarray
    degrees: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, passages: Words, doc_ids: np.ndarray) -> SuffixAutomaton:
        """Build the automaton from passages and their document ids, which must be ascending."""
        words = np.insert(passages.codes, offsets(passages.counts)[1:], _SEPARATOR)
        word_doc_ids = np.repeat(doc_ids, passages.counts + 1)
        transitions, lengths, links, sources = _build_states(
            words.tolist(), word_doc_ids.tolist()
        )
        return cls(
            passages.distinct,
            np.array(lengths, np.int32),
            np.array(links, np.int32).clip(0),
            np.array(sources, np.int64),
            np.fromiter(map(len, transitions), np.int32),
            np.fromiter(chain.from_iterable(transitions), np.int32),
            np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32),
        )

    @classmethod
    def from_bytes(cls, compressed: bytes) -> SuffixAutomaton:
        return cls(*pickle.loads(zstandard.decompress(compressed)))

    def to_bytes(self) -> bytes:
        return zstandard.compress(pickle.dumps(tuple(self)), 1)

    def matching_statistics(self, texts: Words, doc_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest match ending at each word, in any earlier document.

        Traversal is vectorized across texts. Each step either consumes a word or follows a suffix
        link, so there are at most two steps per word of the longest text.
        """
        transition_index = pd.Index(
            _transition_keys(run_indices(self.degrees), self.labels)
        )
        targets = np.append(
            self.targets, 0
        )  # Missing transitions (index -1) map to the root.
        vocab_indices = pc.index_in(texts.distinct, self.vocabulary).fill_null(
            _UNKNOWN_WORD
        )
        words = vocab_indices.to_numpy()[texts.codes]
        bounds = offsets(texts.counts)
        match_lengths = np.zeros(len(words), np.int64)
        zeros = np.zeros(len(doc_ids), np.int64)
        cursors = np.stack([bounds[:-1], bounds[1:], doc_ids, zeros, zeros])
        while (cursors := cursors.compress(cursors[0] < cursors[1], axis=1)).size:
            pos, _, doc_id, state, length = cursors
            target = targets[
                transition_index.get_indexer(_transition_keys(state, words[pos]))
            ]
            can_extend = (target > 0) & (self.sources[target] < doc_id)
            link = self.links[state]
            match_lengths[pos] = length[:] = np.where(
                can_extend, length + 1, self.lengths[link]
            )
            pos += can_extend | (state == 0)
            state[:] = np.where(can_extend, target, link)
        return match_lengths

    def repeated_spans(
        self, texts: Words, doc_ids: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge matches of at least ``min_words`` into maximal spans (text index, start, end)."""
        match_lengths = self.matching_statistics(texts, doc_ids)
        bounds = offsets(texts.counts)
        match_ends = np.flatnonzero(match_lengths >= min_words)
        rows = np.searchsorted(bounds, match_ends, side="right") - 1
        ends = match_ends + 1 - bounds[rows]
        starts = ends - match_lengths[match_ends]
        is_gap = np.ones(len(match_ends) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        return rows[is_gap[:-1]], starts[is_gap[:-1]], ends[is_gap[1:]]


def _transition_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a key per (state, label). The multiplier is a prime above any label, to spread keys."""
    return states * 2_654_435_761 + labels


def _build_states(
    words: list[int], doc_ids: list[int]
) -> tuple[list[dict], list, list, list]:
    """Build the states' transitions, lengths, suffix links and sources, one word at a time."""
    transitions = [{}]
    lengths = [0]
    links = [-1]
    sources = [0]
    last = 0
    for word, doc_id in zip(words, doc_ids):
        state, last = last, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        links.append(0)
        sources.append(doc_id)
        while (
            state >= 0 and (target := transitions[state].setdefault(word, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        links[last] = target
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            sources.append(sources[target])
            links[last] = links[target] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
    return transitions, lengths, links, sources
