"""Subword pieces of a SentencePiece BPE model: encoding by vectorised merges, and decoding.

The symbols of many words lie in one flat array. Each round finds every word's
pair of neighbours with the best merge rank, by a segmented minimum, and merges it
in all words at once. Words without a mergeable pair leave the arrays. A piece
never holds a space after another character, so words are independent, and each
distinct word is encoded once per task (`UnitCache`).
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import map_texts, texts_of
from riskpulse.llm.unit_cache import UnitCache

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000


class PieceModel:
    """The pieces and merge ranks of a model file."""

    def __init__(self, model_path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        texts = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.end_id = model.eos_id()
        self.byte_ids = np.zeros(256, np.int64)
        self.bytes = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                value = int(texts[i][3:5], 16)
                self.byte_ids[value] = i
                self.bytes[i] = bytes([value])
        for i in normal:
            self.bytes[i] = texts[i].replace(SPACE, " ").encode()
        # Symbols are piece ids, or `size` plus the code point for characters that are no piece.
        self.size = size
        self.symbol = np.arange(_CODE_POINTS, dtype=np.int64) + size
        ids = {texts[i]: i for i in normal}
        for text, i in ids.items():
            if len(text) == 1:
                self.symbol[ord(text)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        of = lambda text: ids.get(text, int(self.symbol[ord(text)]) if len(text) == 1 else -1)
        merges = sorted((of(text[:k]) << 32 | of(text[k:]), i) for text, i in ids.items() for k in range(1, len(text))
                        if of(text[:k]) >= 0 and of(text[k:]) >= 0)
        self._keys, self._merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        scores = np.array([-model.get_score(i) for i in range(size)])
        self._rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        self._cache = UnitCache(self._encode_words)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair makes, and its rank (`_NONE` where it makes none)."""
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        merged = self._merged[place]
        return merged, np.where(self._keys[place] == keys, self._rank[merged], _NONE)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, each with one more space before it than written."""
        code_points = np.frombuffer("".join(f" {w}" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol[code_points]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)
        done = []
        while len(symbols):
            merged, rank = self._merge(symbols[:-1], symbols[1:])
            rank[owner[:-1] != owner[1:]] = _NONE
            rank = np.append(rank, np.int32(_NONE))
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == _NONE
            done.append((owner[over], symbols[over]))
            chosen = self._leftmost(symbols, owner, merged, np.flatnonzero((rank == best) & ~over), best)
            symbols[chosen] = merged[chosen]
            over[chosen + 1] = True
            symbols, owner = symbols[~over], owner[~over]
        owner, symbols = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(symbols[order], owner[order], len(words))

    def _leftmost(self, symbols: np.ndarray, owner: np.ndarray, merged: np.ndarray, found: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The pairs to merge in this round, among the best-ranked ones at `found`.

        From left to right and without overlap, until a merge makes a pair at least as
        good as the current one: that pair has its turn first, in the next round.
        """
        if not len(found):
            return found
        run = np.flatnonzero(np.concatenate([[True], np.diff(found) != 1]))
        chosen = found[(found - np.repeat(found[run], np.diff(np.append(run, len(found))))) % 2 == 0]
        words = owner[chosen]
        if not (words[1:] == words[:-1]).any():
            return chosen
        piece = merged[chosen]
        near = np.concatenate([[False], chosen[1:] - chosen[:-1] == 2])
        left = np.where(near, np.concatenate([[0], piece[:-1]]), symbols[chosen - 1])
        right = symbols[np.minimum(chosen + 2, len(symbols) - 1)]
        in_word_left = (chosen > 0) & (owner[chosen - 1] == words)
        in_word_right = (chosen + 2 < len(symbols)) & (owner[np.minimum(chosen + 2, len(symbols) - 1)] == words)
        better = (in_word_left & (self._merge(left, piece)[1] <= best[chosen])) | (in_word_right & (self._merge(piece, right)[1] <= best[chosen]))
        before = np.cumsum(better) - better
        first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        return chosen[before == np.repeat(before[first], np.diff(np.append(first, len(chosen))))]

    def _with_bytes(self, symbols: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            raw = [chr(c).encode("utf-8", "surrogatepass") for c in (symbols[unknown] - self.size).tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[unknown] = [len(r) for r in raw]
            where = np.repeat(symbols >= self.size, counts)
            symbols, owner = np.repeat(symbols, counts), np.repeat(owner, counts)
            symbols[where] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return symbols, np.bincount(owner, minlength=n)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the end id."""
        units = []
        for text in texts:
            text = text.replace(SPACE, " ")
            parts = [run[1:] for run in re.findall(" +[^ ]*", f" {text}")] if "  " in text or text[:1] == " " else text.split(" ")
            units.append(parts if text else [])
        flat, bounds = self._cache.ids(units)
        return [np.append(flat[a:b], self.end_id).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`; the space put before the first word goes, and control ids have no text."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@cache
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _path(model_path: str | None) -> str:
    return model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id and ids (array, with the end id) for every row; null text is empty text, whose only id is the end id.

    `model_path` defaults to `MODEL_FILE` in the folder TOKENIZER_DIR.
    """
    path = _path(model_path)
    return map_texts(texts_of(docs), lambda texts: {"ids": _model(path).encode(texts)}, "ids array<int>")


def decode_documents(tokens: DataFrame, model_path: str | None = None) -> DataFrame:
    """`tokens` with the text that its `ids` stand for, in a column `text` (null where ids is null)."""
    path = _path(model_path)

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            texts = [None if ids.as_py() is None else _model(path).decode(ids.values.to_numpy().tolist()) for ids in batch.column("ids")]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})

    kept = tokens.drop("text")
    return kept.mapInArrow(run, kept.withColumn("text", F.lit(None).cast("string")).schema)
