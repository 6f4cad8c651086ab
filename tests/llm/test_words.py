"""Words, their hashes and runs, against Python's own splitting."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa

from chartwise.llm.words import BLOCK_BYTES, TextBlock, handed_on, text_blocks, windows


def test_words_are_runs_of_non_space_bytes(odd_texts):
    texts = odd_texts * 3
    found = [[] for _ in texts]
    for block in text_blocks(pa.array(texts, pa.string())):
        for start, stop, doc in zip(block.starts, block.stops, block.doc):
            found[block.first_row + doc].append(block.buffer[start:stop])
    assert found == [(t or "").encode().split() for t in texts]


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    texts = ["ab cd ab", "cd", "", "ab"]
    (block,) = text_blocks(pa.array(texts))
    a, b = block.hashes()[:2]
    assert block.hashes().tolist() == [a, b, a, b, a] and a != b


def test_a_text_longer_than_a_block_stays_whole():
    long = "word " * (BLOCK_BYTES // 4)
    blocks = list(text_blocks(pa.array(["a", long, "b"])))
    assert [len(b) for b in blocks] == [1, 1, 1] and len(blocks[1].starts) == BLOCK_BYTES // 4


def test_windows_stay_inside_a_text():
    (block,) = text_blocks(pa.array(["a b c d", "a b c", "b c d"]))
    runs, at = windows(block.hashes(), block.doc, 3)
    assert at.tolist() == [0, 1, 4, 7] and runs[0] == runs[2] and runs[1] == runs[3]
    assert len(np.unique(runs)) == 2


def test_a_long_text_leaves_no_memory_behind():
    TextBlock([b"usual text"]).hashes()
    tracemalloc.start()
    assert len(np.unique(TextBlock([b"long text " * BLOCK_BYTES]).hashes())) == 2
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert left < BLOCK_BYTES * 20


def test_what_tasks_hand_on_is_dropped_by_tasks_of_another_kind():
    class Vocabulary:
        pass

    texts, seen = pa.array(["a b"]), []
    for _ in range(2):
        with handed_on("vocabulary", Vocabulary) as held:
            list(text_blocks(texts))
            seen.append(weakref.ref(held))
    assert seen[0]() is seen[1]() is held
    del held
    list(text_blocks(texts))
    assert seen[0]() is None
