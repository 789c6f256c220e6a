"""Vectorized parsing of a single byte range of a JSON file.

Based on the structural index of Langdale and Lemire ("Parsing gigabytes of JSON per second", 2019):
quote parity identifies the bytes inside strings, and the structural characters outside them
determine the rest. A range's *section* runs from its first comma to the first comma after the
range, so no string, number or object member is ever split.
"""

import json
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from needlemill.functions.ragged import offsets_from_lengths, run_offsets

# Additional row kinds: the end of a container opened in an earlier section, and a syntax error.
END, ERROR = "end", "error"
LOOKAHEAD_BYTES = 1_024
SCALAR = (
    r"\A(true|false|null|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"
    r'|"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*")\z'
)


class Token(IntEnum):
    """Token classes. ``EDGE`` marks the start or end of the file."""

    SCALAR = 0
    OPENING = 1
    CLOSING = 2
    COMMA = 3
    COLON = 4
    BLANK = 5
    KEY = 6
    EDGE = 7


def _build_byte_lookup(byte_groups: dict, default) -> np.ndarray:
    values = {byte: value for group, value in byte_groups.items() for byte in group}
    return np.array([values.get(byte, default) for byte in range(256)])


STRUCTURAL_TOKENS = {
    b"{[": Token.OPENING,
    b"}]": Token.CLOSING,
    b",": Token.COMMA,
    b":": Token.COLON,
}
TOKEN_CLASS_BY_BYTE = _build_byte_lookup(
    STRUCTURAL_TOKENS | {b" \t\n\r": Token.BLANK}, Token.SCALAR
).astype(np.int8)
FIRST_BYTE_KINDS = {
    b"{": "object",
    b"[": "array",
    b'"': "string",
    b"tf": "boolean",
    b"n": "null",
}
KIND_BY_BYTE = _build_byte_lookup(FIRST_BYTE_KINDS | {b"}]": END}, "number")
ALLOWED_NEXT_TOKENS = {
    Token.EDGE: {Token.SCALAR, Token.OPENING},
    Token.OPENING: {Token.SCALAR, Token.OPENING, Token.KEY, Token.CLOSING},
    Token.KEY: {Token.COLON},
    Token.COLON: {Token.SCALAR, Token.OPENING},
    Token.COMMA: {Token.SCALAR, Token.OPENING, Token.KEY},
    Token.SCALAR: {Token.COMMA, Token.CLOSING, Token.EDGE},
    Token.CLOSING: {Token.COMMA, Token.CLOSING, Token.EDGE},
}
TRANSITION_MATRIX = np.array(
    [[token in ALLOWED_NEXT_TOKENS.get(prev, ()) for token in Token] for prev in Token]
)


class _Section(NamedTuple):
    start: int
    data: np.ndarray
    classes: np.ndarray
    depth: int
    is_last: bool


def count_marks(file: pa.NativeFile, start: int, size: int) -> dict:
    """Count a range's unescaped quotes, and its brackets by quote parity (even, then odd)."""
    data = np.frombuffer(file.read_at(size, start), np.uint8)
    is_quote = _unescaped_quote_mask(data, _is_escaped(file, start))
    parity = np.logical_xor.accumulate(is_quote)
    classes = TOKEN_CLASS_BY_BYTE.take(data)
    openings, closings = (
        parity[classes == token] for token in (Token.OPENING, Token.CLOSING)
    )
    return {
        "n_quotes": [is_quote.sum()],
        "n_openings": [np.bincount(openings, minlength=2)],
        "n_closings": [np.bincount(closings, minlength=2)],
    }


def list_values(
    file: pa.NativeFile, start: int, size: int, in_string: int, depth: int
) -> dict:
    """Parse the values in a range's section, given the parser state at the start of the range.

    ``parent`` is null if the row's container was opened in an earlier section. ``is_open`` marks a
    container that closes in a later one. A section with invalid syntax returns one ``ERROR`` row.
    """
    if (section := _read_section(file, start, size, bool(in_string), depth)) is None:
        return {}
    starts, tokens, scalars = _tokenize(section)
    first_bytes = section.data[starts]
    offsets = section.start + starts
    depth_deltas = (tokens == Token.OPENING).astype(np.int64) - (
        tokens == Token.CLOSING
    )
    depths = section.depth + offsets_from_lengths(depth_deltas)
    texts, is_valid = _decode_scalars(scalars)
    scalar_idx = np.cumsum(np.isin(tokens, [Token.SCALAR, Token.KEY])) - 1

    value_idx = np.flatnonzero(tokens <= Token.CLOSING)
    is_closing = tokens[value_idx] == Token.CLOSING
    has_key = tokens[value_idx - 1] == Token.COLON
    in_object = np.where(is_closing, first_bytes[value_idx] == ord("}"), has_key)
    parents = _find_parent_containers(tokens, depths, value_idx)
    errors = [
        _find_unexpected_tokens(section, tokens, depths),
        np.searchsorted(scalar_idx, np.flatnonzero(~is_valid)),
        value_idx[(parents >= 0) & (in_object != (first_bytes[parents] == ord("{")))],
    ]
    if len(errors := np.concatenate(errors)):
        offsets_with_end = np.append(offsets, section.start + len(section.data))
        return {"offset": [offsets_with_end[errors.min()]], "kind": [ERROR]}

    def get_texts(token_idx: np.ndarray, has_text: np.ndarray) -> pa.Array:
        return texts.take(
            pa.array(scalar_idx.take(token_idx, mode="clip"), mask=~has_text)
        )

    columns = {
        "offset": offsets[value_idx],
        "depth": depths[value_idx],
        "parent": pa.array(offsets[parents], mask=parents < 0),
        "in_object": in_object,
        "key": get_texts(value_idx - 2, has_key),
        "kind": pa.array(KIND_BY_BYTE).take(first_bytes[value_idx]),
        "text": get_texts(value_idx, tokens[value_idx] == Token.SCALAR),
        "is_open": (tokens[value_idx] == Token.OPENING)
        & ~np.isin(value_idx, parents[is_closing]),
    }
    batch = pa.record_batch(columns).filter(~is_closing | (parents < 0))
    return dict(zip(columns, batch.columns))


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    end = offset
    while end:
        start = max(end - LOOKAHEAD_BYTES, 0)
        end = start + len(file.read_at(end - start, start).rstrip(b"\\"))
        if end > start:
            break
    return (offset - end) % 2 == 1


def _unescaped_quote_mask(data: np.ndarray, starts_escaped: bool) -> np.ndarray:
    """Return a boolean mask of the unescaped quotes."""
    backslashes = np.flatnonzero(np.append(starts_escaped, data == ord("\\")))
    runs = run_offsets(backslashes - np.arange(len(backslashes)))
    is_quote = np.append(data == ord('"'), False)
    is_quote[backslashes[runs[1:][np.diff(runs) % 2 == 1] - 1]] = False
    return is_quote[:-1]


def _read_section(
    file: pa.NativeFile, start: int, size: int, in_string: bool, depth: int
) -> _Section | None:
    """Read a range's section, including both delimiting commas.

    Return None if the range contains no comma, unless it is the file's first range.
    """
    starts_escaped = _is_escaped(file, start)
    lookahead = LOOKAHEAD_BYTES
    while True:
        data = np.frombuffer(file.read_at(size + lookahead, start), np.uint8)
        classes = TOKEN_CLASS_BY_BYTE.take(data)
        string_mask = (
            np.logical_xor.accumulate(_unescaped_quote_mask(data, starts_escaped))
            != in_string
        )
        classes[string_mask] = Token.SCALAR
        commas = np.flatnonzero(classes == Token.COMMA)
        in_range, past_end = np.split(commas, [np.searchsorted(commas, size)])
        if start and not len(in_range):
            return None
        if len(past_end) or len(data) < size + lookahead:
            break
        lookahead *= 2
    span = slice(
        int(in_range[0]) if start else 0, past_end[0] + 1 if len(past_end) else None
    )
    prefix_counts = np.bincount(classes[: span.start], minlength=len(Token))
    depth += prefix_counts[Token.OPENING] - prefix_counts[Token.CLOSING]
    return _Section(
        start + span.start, data[span], classes[span], depth, not len(past_end)
    )


def _tokenize(section: _Section) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return token start offsets, token classes, and the raw bytes of all scalars and keys."""
    is_scalar = section.classes == Token.SCALAR
    bounds = np.flatnonzero(np.diff(is_scalar, prepend=False, append=False))
    is_start = ~is_scalar & (section.classes != Token.BLANK)
    is_start[bounds[::2]] = True
    starts = np.flatnonzero(is_start)
    tokens = section.classes[starts]
    tokens[:-1][
        (section.data[starts[:-1]] == ord('"')) & (tokens[1:] == Token.COLON)
    ] = Token.KEY
    buffers = map(
        pa.py_buffer,
        (offsets_from_lengths(np.diff(bounds)[::2]), section.data[is_scalar]),
    )
    scalars = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) // 2, [None, *buffers]
    )
    return starts, tokens, scalars


def _decode_scalars(scalars: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the unquoted, unescaped text of each scalar and a validity mask."""
    encoded = scalars.dictionary_encode()
    try:
        distinct = encoded.dictionary.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.nulls(len(scalars), pa.string()), np.zeros(len(scalars), bool)
    is_valid = pc.match_substring_regex(distinct, SCALAR)
    has_escapes = pc.and_(is_valid, pc.match_substring(distinct, "\\"))
    parsed = json.loads(f"[{','.join(distinct.filter(has_escapes).to_pylist())}]")
    unescaped = pa.array(
        [text.encode(errors="replace") for text in parsed], pa.string()
    )
    texts = pc.replace_with_mask(pc.ascii_trim(distinct, '"'), has_escapes, unescaped)
    return texts.take(encoded.indices), np.asarray(is_valid.take(encoded.indices))


def _find_parent_containers(
    tokens: np.ndarray, depths: np.ndarray, value_idx: np.ndarray
) -> np.ndarray:
    """Return the index of the enclosing opening bracket for each token in ``value_idx``, or -1."""
    openings = np.flatnonzero(tokens == Token.OPENING)
    stride = len(depths)
    keys = np.append(
        np.iinfo(np.int64).min, np.sort(depths[openings + 1] * stride + openings)
    )
    candidates = keys[np.searchsorted(keys, depths[value_idx] * stride + value_idx) - 1]
    return np.where(candidates // stride == depths[value_idx], candidates % stride, -1)


def _find_unexpected_tokens(
    section: _Section, tokens: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the indices of tokens that violate the grammar, counting EOF as an extra token."""
    prefix = [Token.EDGE] * (section.start == 0)
    suffix = [Token.EDGE] * section.is_last
    padded = np.concatenate([prefix, tokens, suffix]).astype(np.int8)
    unexpected = (
        np.flatnonzero(~TRANSITION_MATRIX[padded[:-1], padded[1:]]) + 1 - len(prefix)
    )
    top_level = np.flatnonzero(
        np.isin(tokens, [Token.CLOSING, Token.COMMA]) & (depths[:-1] < 1)
    )
    unclosed = np.full(int(section.is_last and depths[-1] != 0), len(tokens))
    return np.concatenate([unexpected, top_level, unclosed])
