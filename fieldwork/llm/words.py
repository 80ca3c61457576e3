"""Words that tokenizers encode on their own, so that each distinct word is encoded once.

Neither byte-level nor SentencePiece vocabularies join a letter to the space
after it, so a text may be cut before every space that stands between two
other characters. The ids of the words, end to end, are the ids of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r"(?<=\S)(?= \S)")
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: Texts in which some space is no place to cut.
UNEVEN = f"{_WHITE} | {_WHITE}| $"


def slices(texts: list[str], limit: int) -> Iterator[tuple[list[int], list[str], bool]]:
    """Row numbers and texts in slices of about ``limit`` characters, and whether the last text ends there.

    Longer texts are cut between words and go on in the next slice.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        begin = 0
        while len(text) - begin > limit and (cut := CUT.search(text, begin + limit)):
            yield [*rows, row], [*parts, text[begin : cut.start()]], False
            rows, parts, size, begin = [], [], 0, cut.start()
        rows.append(row)
        parts.append(text[begin:])
        size += len(parts[-1])
        if size > limit:
            yield rows, parts, True
            rows, parts, size = [], [], 0
    if rows:
        yield rows, parts, True


def distinct_words(parts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """The number of every word of all texts, where each text's words begin (and the last end), and the words."""
    texts = pa.array(parts, pa.string())
    if pc.any(pc.match_substring_regex(texts, UNEVEN)).as_py():
        lists = [CUT.split(part) for part in parts]
        found = pa.array([word for words in lists for word in words], pa.string()).dictionary_encode()
        bounds = np.cumsum([0, *map(len, lists)])
        return found.indices.to_numpy(), bounds, found.dictionary
    lists = pc.split_pattern(texts, " ")
    flat, bounds = lists.flatten(), lists.offsets.to_numpy()
    found = flat.dictionary_encode()
    codes = found.indices.to_numpy().copy()
    codes[bounds[:-1]] = len(found.dictionary) + np.arange(len(parts))  # no space before a text's first word
    words = pc.binary_join_element_wise(pa.scalar(""), found.dictionary, pa.scalar(" "))
    return codes, bounds, pa.concat_arrays([words, flat.take(pa.array(bounds[:-1]))])


def gathered(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each coded word, end to end, and where each word's begin (and the last end).

    ``values`` holds ``sizes[0]`` values of word 0, then those of word 1, and so on.
    """
    many, begins = sizes[codes], np.cumsum(sizes) - sizes
    upto = np.concatenate(([0], np.cumsum(many)))
    return values[np.repeat(begins[codes] - upto[:-1], many) + np.arange(upto[-1])], upto
