"""Tokenization and feature extraction for the secret tagger.

A token is a sequence of letters and digits, or any other single visible character. A *run* is a sequence of tokens
with no whitespace between them.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from playtally.llm.batches import sliding_uint64_view

# Words and symbols that often appear near a credential. Words match case-insensitively on their first eight letters.
CUE_WORDS = (
    "access api apikey auth authorization basic bearer client credential key pass passphrase passwd password private "
    "pwd secret session signature token = : \" ' @ / _ - ."
).split()

# Pads between texts so that no feature's context window reaches the next text. NUL is never part of a secret.
_SEPARATOR = " \0 \0 \0 \0 "

_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _SIGN, _CODE_SIGN = (
    1 << bit for bit in range(7)
)
_LENGTH_BINS = (2, 4, 6, 9, 12, 16, 24, 32)
_SWITCH_BINS = (1, 2, 3, 5, 8, 12)
_LENGTHS = len(_LENGTH_BINS) + 1
_SWITCHES = len(_SWITCH_BINS) + 1
_SHAPES = 512
_KINDS = 4

_TEMPLATE_SIZE = 2 * _SHAPES
FEATURE_COUNT = 12 * _TEMPLATE_SIZE


def _build_character_classes() -> np.ndarray:
    """Build a lookup table of class flags per ASCII character. The last entry covers all non-ASCII characters."""
    classes = np.zeros(129, np.uint8)
    for flag, characters in (
        (_LOWER, string.ascii_lowercase),
        (_UPPER, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_FOREIGN, "\x80"),
        (_NOT_HEX, set(string.ascii_letters + "\x80") - set(string.hexdigits)),
        (_SIGN, string.punctuation + "\0"),
        (_CODE_SIGN, "=:;{}_"),
    ):
        classes[[ord(character) for character in characters]] |= flag
    return classes


_CHARACTER_CLASSES = _build_character_classes()
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_CUE_CODES = np.unique(
    [int.from_bytes(cue[:8].encode(), "little") for cue in CUE_WORDS]
).astype(np.uint64)


@dataclass(frozen=True)
class Tokens:
    """The tokens of several concatenated texts. Offsets are in code points, and text i starts at `origins[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    is_separator: np.ndarray
    origins: np.ndarray
    features: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    joined = _SEPARATOR.join(["", *texts, ""])
    codes = np.minimum(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), 128
    ).astype(np.uint8)
    text_offsets = np.cumsum(
        [len(_SEPARATOR)] + [len(text) + len(_SEPARATOR) for text in texts]
    )
    classes = _CHARACTER_CLASSES.take(codes)
    is_symbol = classes >= _SIGN
    in_word = (classes > 0) & ~is_symbol
    starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
    ends = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1

    # Shape features: character classes, length, and the number of switches between lowercase, uppercase and digits.
    flags = np.bitwise_or.reduceat(classes, starts).astype(np.int16)
    length_bin = _bucketize(ends - starts, _LENGTH_BINS)
    shape = np.where(
        flags >= _SIGN,
        _SIGN * _LENGTHS + codes[starts].astype(np.int16),
        flags * _LENGTHS + length_bin,
    )
    case = classes & (_LOWER | _UPPER | _DIGIT)
    is_switch = (case != np.roll(case, 1)) & (case > 0) & (np.roll(case, 1) > 0)
    switch_counts = np.add.reduceat(is_switch, starts, dtype=np.int32)
    kind = np.select(
        [flags >= _SIGN, switch_counts >= 3, flags & _DIGIT > 0], [3, 2, 1]
    ).astype(np.int16)

    # Context features: the shapes of neighbouring tokens, whether whitespace separates them, and their cue word ids.
    is_adjacent = starts == np.roll(ends, 1)
    prefix_codes = (
        sliding_uint64_view(codes.tobytes().lower() + bytes(8))[starts]
        & _BYTE_MASKS[np.minimum(ends - starts, 8)]
    )
    cue_ids = np.searchsorted(_CUE_CODES, prefix_codes, side="right")
    cue_ids = np.where(_CUE_CODES[cue_ids - 1] == prefix_codes, cue_ids, 0).astype(
        np.int16
    )

    # Run features: a key that spans several tokens is long and has many class switches when taken as a whole.
    run_starts = np.flatnonzero(~is_adjacent)
    run_sizes = np.diff(run_starts, append=len(starts))
    run_length_bin = _bucketize(
        ends[run_starts + run_sizes - 1] - starts[run_starts], _LENGTH_BINS
    )
    run_shape = (
        _bucketize(np.add.reduceat(switch_counts, run_starts), _SWITCH_BINS) * _LENGTHS
        + run_length_bin
    ).repeat(run_sizes)

    templates = [
        shape,
        (_bucketize(switch_counts, _SWITCH_BINS) * _LENGTHS + length_bin) * 8
        + (flags & (_LOWER | _UPPER | _DIGIT)),
        np.roll(shape, 1) * 2 + is_adjacent,
        np.roll(shape * 2 + is_adjacent, -1),
        *(np.roll(cue_ids, lag) * _KINDS + kind for lag in range(-1, 5)),
        ((run_shape * 2 + is_adjacent) * 2 + np.roll(is_adjacent, -1)) * _KINDS + kind,
        _compute_style_features(flags, np.searchsorted(starts, text_offsets[1:-1]))
        * _KINDS
        + kind,
    ]
    features = (
        np.stack(templates, dtype=np.intp)
        + np.arange(0, FEATURE_COUNT, _TEMPLATE_SIZE)[:, None]
    )
    return Tokens(starts, ends, codes[starts] == 0, text_offsets, features)


def _bucketize(values: np.ndarray, bin_edges: tuple[int, ...]) -> np.ndarray:
    """Return each value's bin index: the number of `bin_edges` less than or equal to it."""
    return (
        np.searchsorted(bin_edges, np.arange(bin_edges[-1] + 1), side="right")
        .astype(np.int16)
        .take(values, mode="clip")
    )


def _compute_style_features(
    flags: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """For each token, encode how much its text resembles code or config and whether it is heavily uppercase."""
    num_padding_tokens = _SEPARATOR.count("\0")
    text_starts = np.r_[num_padding_tokens, text_boundaries]
    token_counts = np.diff(text_starts, append=len(flags))
    code_ratio = (
        np.add.reduceat(flags >= _CODE_SIGN, text_starts, dtype=np.int32) / token_counts
    )
    uppercase_ratio = (
        np.add.reduceat(
            flags & (_LOWER | _UPPER) == _UPPER, text_starts, dtype=np.int32
        )
        / token_counts
    )
    styles = np.searchsorted((0.01, 0.1), code_ratio) * 2 + (uppercase_ratio > 0.25)
    return np.r_[np.zeros(num_padding_tokens, int), styles.repeat(token_counts)]
