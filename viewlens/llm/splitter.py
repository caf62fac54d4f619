r"""Byte-level BPE pre-tokenization, compiled into a finite-state transducer.

The equivalent regular expression is::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The rule never backtracks more than one character, so each transition outputs whether a word starts
at the current character, the previous character, or both.
"""

from enum import IntEnum
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from viewlens.llm.arrays import per_character
from viewlens.llm.transducer import Transducer

Kind = IntEnum("Kind", "LETTER STMD RV L E DIGIT SIGN APOSTROPHE SPACE BLANK", start=0)
State = IntEnum(
    "State",
    "BETWEEN LETTERS DIGITS SIGNS APOSTROPHE WANTS_E WANTS_L SPACE BLANK RUN_SPACE RUN_BLANK",
    start=0,
)
_HERE, _BEFORE = 1, 2

_CHARACTER_KINDS = {
    **dict.fromkeys("stmd", Kind.STMD),
    **dict.fromkeys("rv", Kind.RV),
    "l": Kind.L,
    "e": Kind.E,
    "'": Kind.APOSTROPHE,
    " ": Kind.SPACE,
}
_RUN_STATE_BY_KIND = {
    **dict.fromkeys((Kind.LETTER, Kind.STMD, Kind.RV, Kind.L, Kind.E), State.LETTERS),
    Kind.DIGIT: State.DIGITS,
    Kind.SIGN: State.SIGNS,
    Kind.APOSTROPHE: State.SIGNS,
    Kind.SPACE: State.RUN_SPACE,
    Kind.BLANK: State.RUN_BLANK,
}
_START_STATE_BY_KIND = _RUN_STATE_BY_KIND | {
    Kind.APOSTROPHE: State.APOSTROPHE,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
}
_CONTRACTIONS = {
    (State.APOSTROPHE, Kind.STMD): State.BETWEEN,
    (State.APOSTROPHE, Kind.RV): State.WANTS_E,
    (State.APOSTROPHE, Kind.L): State.WANTS_L,
    (State.WANTS_E, Kind.E): State.BETWEEN,
    (State.WANTS_L, Kind.L): State.BETWEEN,
}
_WHITESPACE_STATES = (State.SPACE, State.BLANK, State.RUN_SPACE, State.RUN_BLANK)
# Maps each state whose last character may start a new word to the state to resume from if it does.
_BACKTRACK_STATES = {
    State.WANTS_E: State.LETTERS,
    State.WANTS_L: State.LETTERS,
    State.RUN_SPACE: State.SPACE,
    State.RUN_BLANK: State.BLANK,
}


def word_starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a word in a batch of texts."""
    symbols = np.append(
        _classify_character(code_points).astype(np.uint8), np.uint8(Kind.SIGN)
    )
    symbols[offsets] += len(Kind)
    outputs = _build_transducer().run(symbols)
    return ((outputs[:-1] & _HERE) | (outputs[1:] & _BEFORE)).astype(bool)


def _step(state: State, kind: Kind) -> tuple[State, int]:
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    run_state = _RUN_STATE_BY_KIND[kind]
    if state in _WHITESPACE_STATES and run_state in _WHITESPACE_STATES:
        return run_state, 0
    if state in _BACKTRACK_STATES:
        next_state, output = _step(_BACKTRACK_STATES[state], kind)
        return next_state, output | _BEFORE
    if state in (run_state, State.SPACE) or (state, run_state) == (
        State.APOSTROPHE,
        State.SIGNS,
    ):
        return run_state, 0
    return _START_STATE_BY_KIND[kind], _HERE


def _step_into_next_text(state: State, kind: Kind) -> tuple[State, int]:
    is_partial_contraction = state in (State.WANTS_E, State.WANTS_L)
    return _START_STATE_BY_KIND[kind], _HERE | (
        _BEFORE if is_partial_contraction else 0
    )


@cache
def _build_transducer() -> Transducer:
    """Build the transducer. Its alphabet is every ``Kind``, then their start-of-text variants."""
    steps = (_step, _step_into_next_text)
    table = np.array(
        [[step(state, kind) for step in steps for kind in Kind] for state in State]
    )
    return Transducer(table[..., 0].copy(), table[..., 1].astype(np.uint8))


@per_character
def _classify_character(character: str) -> Kind:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    if character in _CHARACTER_KINDS:
        return _CHARACTER_KINDS[character]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for sample, kind in (("a", Kind.LETTER), ("1", Kind.DIGIT), ("!", Kind.SIGN)):
        if len(pre_tokenize(sample + character)) == 1:
            return kind
    return Kind.BLANK
