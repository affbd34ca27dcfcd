"""Shingles of short texts, compared with runs of words cut in plain Python."""

import itertools

import pyarrow as pa
import pytest

from martcube.llm.word_hashes import shingles, words_of


def runs(text, size):
    words = text.split()
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])


@pytest.mark.parametrize("size", [5, 10])
@pytest.mark.parametrize("lengths", [[n] for n in range(12)] + [[2, 0, 1], [3, 11, 2], [0, 0], [9, 1]])
def test_shingles_of_short_slices(size, lengths):
    word = itertools.cycle("abcdefg")
    texts = [" ".join(next(word) for _ in range(n)) for n in lengths]
    found = [shingles(w, size) for w in words_of(pa.array(texts, pa.string()))]
    hashes = [int(h) for part, _ in found for h in part]
    rows = [int(r) for _, part in found for r in part]
    expected = [(row, run) for row, text in enumerate(texts) for run in runs(text, size)]
    assert rows == [row for row, _ in expected]
    assert len(set(zip(hashes, (run for _, run in expected)))) == len({run for _, run in expected}) == len(set(hashes))
