"""Compute the pre-token boundaries of a byte-level BPE tokenizer, vectorised over a batch of texts.

The pre-tokenizer pattern matches an English contraction; a run of letters, numbers or other symbols
with an optional leading space; or whitespace up to the last character before a word.
"""

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, SIGN, SPACE = range(4)

CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@lru_cache(maxsize=1 << 16)
def character_kind(code_point: int) -> int:
    """Classify a code point using the tokenizer library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1:
            return char_class
    return SPACE


def pretoken_bounds(
    content: bytes, text_offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the byte offsets of pre-token boundaries in concatenated texts, which must be valid UTF-8.

    Each of the `special_tokens` is a separate pre-token and acts as a text boundary.
    """
    data = np.frombuffer(content, np.uint8)
    char_classes = _char_classes_by_byte(content)
    special_spans = _special_spans(content, text_offsets, special_tokens)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = is_text_boundary[special_spans] = True

    is_token_boundary = is_text_boundary.copy()
    class_changes = (char_classes[1:] != char_classes[:-1]) & ~is_text_boundary[1:-1]
    is_token_boundary[1:-1] |= class_changes & (data[:-1] != ord(" "))
    last_spaces = np.flatnonzero(class_changes & (char_classes[:-1] == SPACE))
    while (is_continuation_byte := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation_byte
    is_token_boundary[last_spaces] = True

    starts, ends = _as_spans(
        [match.span() for match in CONTRACTION.finditer(content)]
    ).T
    is_contraction = (
        is_token_boundary[starts]
        & ~is_text_boundary[starts + 1]
        & ~is_text_boundary[ends - 1]
    )
    is_token_boundary[starts[is_contraction] + 1] = False
    is_token_boundary[ends[is_contraction]] = True

    for start, end in special_spans:
        is_token_boundary[start + 1 : end] = False
    return np.flatnonzero(is_token_boundary)


def _char_classes_by_byte(content: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_classes = bytes(map(character_kind, range(128))).ljust(256)
    char_classes = np.frombuffer(bytearray(content).translate(ascii_classes), np.uint8)
    data = np.frombuffer(content, np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    code_point_classes = np.fromiter(
        map(character_kind, unique_code_points.tolist()), np.uint8
    )[inverse]
    char_classes[non_ascii] = np.repeat(
        code_point_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


def _special_spans(
    content: bytes, text_offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    if not present_tokens:
        return _as_spans([])
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = pairwise(text_offsets.tolist())
    return _as_spans(
        [
            match.span()
            for text_span in text_spans
            for match in pattern.finditer(content, *text_span)
        ]
    )


def _as_spans(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.array(spans, np.int64).reshape(-1, 2)
