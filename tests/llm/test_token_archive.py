"""Token archives: exact round trips of coded ids, and documents read back in order. All texts are made up for the tests."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskpulse.llm import range_coder, token_archive
from riskpulse.llm.unit_cache import UnitCache

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")


@pytest.mark.parametrize("n", [1, range_coder.LANES, range_coder.LANES + 1, range_coder.STRETCH, 2 * range_coder.STRETCH + 777])
def test_coded_ids_come_back_from_every_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_000)
    table = range_coder.Frequencies(*np.unique(ids, return_counts=True))
    block = range_coder.encode(ids, table)
    for first in range(len(block.places)):
        assert (range_coder.decode(block, table, first) == ids[first * range_coder.STRETCH:]).all()


def test_codes_are_near_the_entropy():
    ids = np.minimum(np.random.default_rng(1).zipf(1.5, 500_000), 40_000)
    some, counts = np.unique(ids, return_counts=True)
    share = counts / counts.sum()
    block = range_coder.encode(ids, range_coder.Frequencies(some, counts))
    assert len(block.words) + len(block.states) < 1.08 * -(share * np.log2(share)).sum() * len(ids) / 8


def test_a_changed_word_is_noticed():
    ids = np.arange(5000) % 700
    table = range_coder.Frequencies(*np.unique(ids, return_counts=True))
    block = range_coder.encode(ids, table)
    damaged = block._replace(words=bytes([block.words[0] ^ 1]) + block.words[1:])
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode(damaged, table)


def test_counts_beyond_64_bits_and_a_single_id():
    ids = np.full(1000, 7)
    table = range_coder.Frequencies(np.array([7]), np.array([10**17]))
    assert (range_coder.decode(range_coder.encode(ids, table), table) == ids).all()


@needs_tokenizers
def test_archive_returns_the_library_ids_in_document_order(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_archive, "BLOCK_IDS", 50)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_archive.TOKENIZER_FILE))
    library.encode_special_tokens = True
    odd = ["", None, "  two\n\nlines\tand 3 # signs ", "<|endoftext|> É é ΣΑΣ", " x y\x1cz", "don't we'll 's", "long " * 4000]
    rows = [(i * 7 % 60, odd[i % len(odd)] if i % 3 else f"text {i} of many", "n") for i in range(60)] + [(None, "no id", "n"), (7, "again", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    path = f"{scratch}/archive-{uuid.uuid4().hex}"
    token_archive.write_archive(docs, path)
    found = sorted(token_archive.read_archive(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found[:-1])]).tolist()
    encoded = [[*library.encode(text or "", add_special_tokens=False).ids, token_archive.END_ID] for _, text, _ in rows]
    assert sorted((r["doc_id"] or -1, r["ids"]) for r in found) == sorted((doc_id or -1, ids) for (doc_id, _, _), ids in zip(rows, encoded))
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["n_tokens"] == len(r["ids"]) for r in found)


@needs_tokenizers
def test_archive_of_nothing(spark, scratch):
    path = f"{scratch}/archive-{uuid.uuid4().hex}"
    token_archive.write_archive(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_archive.read_archive(spark, path).collect() == []


@needs_tokenizers
def test_only_parts_that_are_no_plain_words_are_encoded_as_texts(monkeypatch):
    tokenizer = token_archive.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_archive.TOKENIZER_FILE))
    library, texts = tokenizer._library, []

    class Watched:
        def encode_batch_fast(self, units, **options):
            texts.extend(units)
            return library.encode_batch_fast(units, **options)

    monkeypatch.setattr(tokenizer, "_library", Watched())
    text = "Plain words, and Größe. ΣΑΣ! don't 12 plain"
    assert np.frombuffer(tokenizer.encode([text])[0], tokenizer.width).tolist() == [
        *library.encode(text, add_special_tokens=False).ids, token_archive.END_ID]
    assert sorted(texts) == ["!", ",", ".", "12", "don't"]


@needs_tokenizers
def test_every_character_gives_the_library_ids_beside_letters_and_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_archive.TOKENIZER_FILE)
    tokenizer = token_archive.WordTokenizer(path)
    chars = [chr(c) for c in [*range(0x3400), *range(0xA000, 0xAD00), *range(0xD700, 0xD800), *range(0xF900, 0x10500), *range(0x1D400, 0x1D500)]]
    texts = [f"x{c}y {c} {c}. '{c}! {c}'s, \u1100{c} \uac00{c}\u11a8 A{c}\u0301 {c}{c}," for c in chars]
    expected = [e.ids for e in tokenizer._library.encode_batch_fast(texts, add_special_tokens=False)]
    found = [np.frombuffer(ids, tokenizer.width).tolist()[:-1] for ids in tokenizer.encode(texts)]
    assert [c for c, a, b in zip(chars, found, expected) if a != b] == []


def test_each_distinct_part_of_a_batch_is_looked_up_once(monkeypatch):
    cache, looked_up = UnitCache(lambda units: (np.array([ord(c) for unit in units for c in unit]), np.array([*map(len, units)]))), []
    numbers = cache._numbers
    monkeypatch.setattr(cache, "_numbers", lambda units, n: looked_up.extend(units) or numbers(units, n))
    for texts in [["ab", "c", "ab", ""], [], ["c", "ab"]], [["d", "ab", "d"]], []:
        looked_up.clear()
        flat, bounds = cache.ids_of_parts(pa.array(texts, pa.list_(pa.large_string())))
        assert ["".join(map(chr, flat[a:b])) for a, b in zip(bounds[:-1], bounds[1:])] == ["".join(units) for units in texts]
        assert sorted(looked_up) == sorted({unit for units in texts for unit in units})
