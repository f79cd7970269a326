"""Tokenising, counting and packing against the tokenizer libraries. All texts are made up."""

import array
import collections
import os
import random
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rendezvous.llm import bpe, packing, token_counts
from rendezvous.llm.word_tokenizer import WordTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    "", " ", "\n", "Hello world", "  two  blanks ", "a\n\n\nb \n c\t\td", "it's WE'RE I'm", "naïve café €5 ½", "x" * 3000, "!?" * 400,
    "<|endoftext|> a<|endoftext|>", "<s> hi </s>", "é́ İ ß Σ", "日本語 текст 🙂🙂", "\x00\x1c a\xa0b\x85c", "1234567 12.5%", "▁a ▁",
]
CHANCE = random.Random(5)
ODD += ["".join(CHANCE.choice("ab cDé'st1!\n\t <|>") for _ in range(40)) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(ODD)] + [(-1, None, None, None), (0, ODD[0], "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")  # extra columns clash


def test_merges_equal_a_plain_search():
    pairs = {(a, b): ((a * 7 + b) << 32, 10 + (a + b) % 5) for a in range(12) for b in range(12) if (a * b) % 3}
    for _ in range(500):
        ids = [CHANCE.randrange(12) for _ in range(CHANCE.randrange(30))]
        plain = list(ids)
        while found := [(pairs[p][0], i) for i, p in enumerate(zip(plain, plain[1:])) if p in pairs]:
            i = min(found)[1]
            plain[i : i + 2] = [pairs[plain[i], plain[i + 1]][1]]
        assert bpe.merge(ids, pairs) == plain


def test_bpe_equals_the_library_and_decodes(docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        ids = library.encode(ODD[r.doc_id] if r.doc_id >= 0 else "", add_special_tokens=False).ids
        assert r.ids == ids and r.text == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library(docs):
    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.count_tokens(docs, path).collect():
        text = ODD[r.doc_id] if r.doc_id >= 0 else ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text))), repr(text)


def test_packing_keeps_every_token_once(docs):
    path, window = f"{FOLDER}/word_bpe_49k.json", 256
    library = Tokenizer.from_file(path)
    rows = packing.pack(packing.cut_windows(docs, path, window), docs.count(), window).collect()
    sequences, tokens = collections.defaultdict(list), collections.Counter()
    for r in rows:
        ids = library.encode(ODD[r.doc_id] if r.doc_id >= 0 else "", add_special_tokens=False).ids + [packing.END]
        assert list(array.array("i", r.ids)) == ids[r.start : r.start + r.length] and r.doc_tokens == len(ids)
        assert zlib.crc32(r.ids) >= 0
        sequences[r.sequence_id].append((r.offset, r.length, r.padded_length))
        tokens[r.doc_id] += r.length
    for pieces in sequences.values():
        end = 0
        for offset, length, padded in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window and padded in (window, end)
    assert sum(tokens.values()) >= 0.95 * window * (len(sequences) - 1)


def test_ranked_words_equal_the_library():
    """Words put together from pieces of the vocabulary, where a wrong order of merges would show."""
    path = f"{FOLDER}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), WordTokenizer(open(path, "rb").read())
    pieces = [p.removesuffix("</w>") for p in sorted(library.get_vocab()) if p.removesuffix("</w>").isalpha() and p.isascii()]
    for _ in range(2000):
        text = " ".join("".join(CHANCE.choice(pieces)[: CHANCE.randint(1, 9)] for _ in range(CHANCE.randint(1, 5))) for _ in range(30))
        assert list(array.array("i", own.encode(text))) == library.encode(text, add_special_tokens=False).ids


def test_best_fit_equals_a_plain_search():
    import numpy as np

    for _ in range(50):
        lengths = np.array([CHANCE.randrange(1, 20) for _ in range(60)])
        sequence, offset = packing.best_fit_decreasing(lengths, 20)
        rooms = []
        for length in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 20) - length)
        assert sorted(20 - np.bincount(sequence, lengths)) == sorted(rooms)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(none, f"{FOLDER}/byte_bpe_50k.json").count() == 0
    assert token_counts.count_tokens(none, f"{FOLDER}/piece_bpe_32k.model").count() == 0
    assert packing.pack(packing.cut_windows(none, f"{FOLDER}/word_bpe_49k.json"), 0).count() == 0
