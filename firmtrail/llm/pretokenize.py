r"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed without a regex engine. Each code point is assigned a character class, which also
resolves the pattern's lookaheads. Each class is a transition function of a small finite automaton.
Function composition is associative, so a single prefix scan yields the state at every code point,
and therefore the piece boundaries.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmtrail.llm.batches import from_byte_buffer

# Code points with the Unicode White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# Contraction suffixes, which form one piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. LAST_* is whitespace directly before non-whitespace, and QUOTE_* is an
# apostrophe followed by a one- or two-letter contraction suffix.
CLASSES = LETTER, NUMBER, OTHER, WHITE, LAST_WHITE, LAST_SPACE, QUOTE_ONE, QUOTE_TWO = (
    range(8)
)
# States: between pieces, inside a run, after a leading space, or with contraction letters remaining.
STATES = BETWEEN, LETTERS, NUMBERS, OTHERS, WHITES, SPACED, ONE_MORE, TWO_MORE = range(
    8
)

# Class -> next state, when the character starts a new piece.
START_TRANSITIONS = {
    LETTER: LETTERS,
    NUMBER: NUMBERS,
    OTHER: OTHERS,
    WHITE: WHITES,
    LAST_WHITE: BETWEEN,
    LAST_SPACE: SPACED,
    QUOTE_ONE: ONE_MORE,
    QUOTE_TWO: TWO_MORE,
}
# Class -> {current state: next state}, when the character continues the current piece instead.
CONTINUE_TRANSITIONS = {
    LETTER: {LETTERS: LETTERS, SPACED: LETTERS, TWO_MORE: ONE_MORE, ONE_MORE: BETWEEN},
    NUMBER: {NUMBERS: NUMBERS, SPACED: NUMBERS},
    WHITE: {WHITES: WHITES},
    **dict.fromkeys((OTHER, QUOTE_ONE, QUOTE_TWO), {OTHERS: OTHERS, SPACED: OTHERS}),
}
# Offset added to the class of a text's first code point, which starts a piece in every state.
FIRST = len(CLASSES)


class PreTokenizer:
    """Splits texts using lookup tables of character classes, transitions and their compositions."""

    def __init__(self) -> None:
        self._class_of = _class_table()
        transitions = [
            tuple(
                CONTINUE_TRANSITIONS.get(class_id, {}).get(
                    state, START_TRANSITIONS[class_id % FIRST]
                )
                for state in STATES
            )
            for class_id in range(2 * FIRST)
        ]
        closure = _composition_closure(transitions)
        self._function_of = np.array(
            [closure.index(transition) for transition in transitions], np.uint8
        )
        # Both tables are indexed by two 4-bit values packed into one byte.
        self._composed = np.zeros(256, np.uint8)
        self._is_boundary = np.zeros(256, bool)
        for i, first in enumerate(closure):
            for j, second in enumerate(closure):
                self._composed[i << 4 | j] = closure.index(
                    _compose_transitions(first, second)
                )
            for class_id in range(2 * FIRST):
                self._is_boundary[i << 4 | class_id] = first[
                    BETWEEN
                ] not in CONTINUE_TRANSITIONS.get(class_id, {})

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in UTF-8 texts, including every text offset."""
        byte_offsets = _code_point_offsets(data)
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(byte_offsets, offsets)] = True

        classes = self._classes(code_points, is_text_start)
        prefix_transitions = np.roll(self._scan(self._function_of.take(classes)), 1)
        is_boundary = self._is_boundary.take(prefix_transitions * 16 + classes)
        return byte_offsets[np.flatnonzero(np.append(is_boundary, True))]

    def _classes(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        classes = self._class_of.take(code_points)
        is_whitespace = classes == WHITE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        classes[:-1] += is_last_whitespace * np.uint8(LAST_WHITE - WHITE)
        classes[:-1] += (
            is_last_whitespace & (code_points[:-1] == ord(" "))
        ) * np.uint8(LAST_SPACE - LAST_WHITE)

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            classes[matches] = QUOTE_ONE if len(suffix) == 1 else QUOTE_TWO
        return classes + is_text_start[:-1] * np.uint8(FIRST)

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose transitions with an inclusive prefix scan in O(n) (Ladner and Fischer, 1980)."""
        if len(transitions) < 2:
            return transitions
        result = transitions.copy()
        result[1::2] = self._scan(
            self._composed.take(transitions[:-1:2] * 16 + transitions[1::2])
        )
        result[2::2] = self._composed.take(result[1:-1:2] * 16 + transitions[2::2])
        return result


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(transitions: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return every function that can be built by composing the given transitions."""
    closure = set(transitions)
    while (
        new_transitions := {
            _compose_transitions(*pair) for pair in product(closure, transitions)
        }
        - closure
    ):
        closure |= new_transitions
    return sorted(closure)


def _code_point_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _class_table() -> np.ndarray:
    """Map every code point to its class. Uses Arrow, whose Unicode data is newer than Python's."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    characters = from_byte_buffer(data, _code_point_offsets(data)).cast(
        pa.large_string()
    )
    table = np.full(len(code_points), OTHER, np.uint8)
    table[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    table[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    table[WHITE_SPACE] = WHITE
    return table
