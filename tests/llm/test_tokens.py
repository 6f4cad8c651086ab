"""Token counts and BPE encodings against the tokenizers library."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartwise.llm.token_counts import ByteBpe, count_tokens, read_vocabulary
from chartwise.llm.word_bpe import WordBpe, encode_texts, token_digests
from chartwise.llm.words import TextBlock

PIECES = [*" \n\tab'sé1.!<|日Σ\x85\xa0　", "'ll", " the", "<|endoftext|>", "<|startoftext|>", "ing", "un", "İ", "é"]


@pytest.fixture(scope="module")
def random_texts():
    draw = random.Random(8)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(4000)] + ["a" * 500, "ab" * 300]


def test_counts_equal_the_library(random_texts):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    expected = Tokenizer.from_str(vocabulary).encode_batch(random_texts, add_special_tokens=False)
    found = ByteBpe(vocabulary).count_block(TextBlock([t.encode() for t in random_texts]))
    assert found.tolist() == [len(e.ids) for e in expected]


def test_encoding_and_decoding_equal_the_library(random_texts):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    library, own = Tokenizer.from_str(vocabulary), WordBpe(vocabulary)
    expected = [e.ids for e in library.encode_batch(random_texts, add_special_tokens=False)]
    found = own.encode_block(TextBlock([t.encode() for t in random_texts]))
    assert [x.tolist() for x in found] == expected
    assert [own.decode(x) for x in found] == library.decode_batch(expected, skip_special_tokens=False)


def test_known_words_take_little_memory():
    draw = random.Random(5)
    words = {"".join(draw.choices("abcdefgh", k=8)) for _ in range(30_000)}
    block, own = TextBlock([" ".join(words).encode()]), WordBpe(read_vocabulary("word_bpe_49k.json"))
    first = own.encode_block(TextBlock([b"a b"]))
    own.apart.clear()
    tracemalloc.start()
    once = own.encode_block(block)[0].tolist()
    own.apart.clear()
    before = tracemalloc.take_snapshot().filter_traces([tracemalloc.Filter(True, "*/word_bpe.py")])
    tracemalloc.stop()
    assert sum(x.size for x in before.statistics("filename")) < 100 * len(words)
    assert own.encode_block(block)[0].tolist() == once
    assert [x.tolist() for x in own.encode_block(TextBlock([b"a b"]))] == [x.tolist() for x in first]


def test_an_encoder_takes_little_memory():
    vocabulary = read_vocabulary("word_bpe_49k.json")
    tracemalloc.start()
    own = WordBpe(vocabulary)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert size < 800 * len(own.names)


def test_every_row_is_counted(odd_documents, odd_texts, no_documents):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocabulary)
    rows = {r.doc_id: r for r in count_tokens(odd_documents, vocabulary, limit=100).collect()}
    for k, text in enumerate(odd_texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[k].n_bytes, rows[k].n_tokens, rows[k].over_limit) == (len((text or "").encode()), n, n > 100)
    assert count_tokens(no_documents, vocabulary).count() == 0


def test_digests_are_of_the_ids_and_the_decoded_text(odd_documents, odd_texts, no_documents):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    rows = {r.doc_id: r for r in token_digests(encode_texts(odd_documents, vocabulary)).collect()}
    for k, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[k].n_tokens == len(ids)
        assert rows[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert token_digests(encode_texts(no_documents, vocabulary)).count() == 0
