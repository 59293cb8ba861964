"""Reproducible sampled segmentations of texts into SentencePiece pieces, and their lossless decoding.

All ways to cut a text into pieces form a lattice. Forward filtering adds up the weight of
all paths to each position; backward sampling then walks from the end and picks each piece in
proportion to the weight of the paths through it. The random numbers come from the row's key,
so a row is cut the same way in every run. Pieces never reach over the start of a word, so the
lattice falls apart into words, whose sums are remembered. Both passes treat all words of many
texts at once.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.worker_memory import remembered
from scrubline.sources.tables import read_table

WORDS = re.compile(r"\n| *[^ \n]+| +")
#: Lattice pieces that a Python process remembers before it drops the later ones, about 25 bytes each.
REMEMBERED_PIECES = 6_000_000
#: The first of them, which are never dropped: frequent words are met early.
KEPT_PIECES = 4_000_000
#: Characters cut at a time, except that a text is never split.
BATCH_CHARACTERS = 2_000_000
#: Bits of a hash that tell most strings without a piece apart before the sorted hashes are searched.
FILTER_BITS = 18
#: SplitMix64's distance between the states of neighbouring draws; also the base of the pieces' 64-bit hashes.
STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers turned into random-looking ones (the SplitMix64 output function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PieceSampler:
    """Samples from the piece lattice of a SentencePiece model with byte fallback.

    Merge-based models store an order of pieces instead of probabilities, so a piece's weight is
    what its place in that order makes likely: 1 / (place + 3), to the power ``sharpness``. High values
    keep close to the likeliest segmentation, low ones spread out.

    A lattice has a node for each position in a word, and for each node the pieces that end there.
    A character without a piece counts as one piece, numbered ``size`` plus its code point, and
    is spelled in bytes at the end.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        order = sorted(plain, key=model.get_score, reverse=True)
        text = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        if any(" " in piece.lstrip(" ") or "\n" in piece for piece in text.values()):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.weights = {text[i]: (i, (place + 3.0) ** -sharpness) for place, i in enumerate(order)}
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.bytes = {i: piece.encode() for i, piece in text.items()} | {i: bytes([b]) for b, i in byte_ids.items()}
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        self.byte_log = -sharpness * math.log(size + 3.0)
        self.logs, self.lengths = np.zeros(size), np.ones(size, np.int64)
        for piece, (i, weight) in self.weights.items():
            self.logs[i], self.lengths[i] = math.log(weight), len(piece)
        self.by_length = {}  # sorted hashes of all pieces of a length, their ids, and the filter
        for length in range(1, int(self.lengths.max()) + 1):
            numbers = np.array([i for piece, (i, _) in self.weights.items() if len(piece) == length], np.int32)
            value = np.zeros(len(numbers), np.uint64)
            for at in range(length):
                value = value * STEP + code_points("".join(text[i][at] for i in numbers.tolist()))
            order = np.argsort(value)
            likely = np.zeros(1 << FILTER_BITS, bool)
            likely[value * STEP >> np.uint64(64 - FILTER_BITS)] = True
            self.by_length[length] = value[order], numbers[order], likely
        self.words: dict[str, int] = {}  # the node at the end of each word
        self.first = np.zeros(1, np.int64)  # where each node's pieces start in the next two
        self.pieces, self.shares = np.zeros(0, np.int32), np.zeros(0)
        self.kept = 0, 1, 0  # how many words, nodes and pieces are never dropped

    def _forget(self) -> None:
        words, nodes, pieces = self.kept
        while len(self.words) > words:
            self.words.popitem()
        self.first, self.pieces, self.shares = self.first[:nodes], self.pieces[:pieces], self.shares[:pieces]

    def _length(self, pieces: np.ndarray) -> np.ndarray:
        """Characters per piece."""
        return np.where(pieces < self.size, self.lengths[np.minimum(pieces, self.size - 1)], 1)

    def _spelled(self, pieces: np.ndarray) -> np.ndarray:
        """Ids per piece: 1, or the UTF-8 bytes of a character without a piece."""
        return 1 + sum((pieces >= self.size + first).astype(np.int64) for first in (0x80, 0x800, 0x10000))

    def learn(self, words: list[str]) -> None:
        """Forward filtering: for each node of new words, the pieces that end there and their summed shares."""
        letters, sizes = code_points("".join(words)), np.array([len(word) for word in words])
        word, last = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes + 1) - 1
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
        start, value = np.arange(len(letters)), np.zeros(len(letters), np.uint64)
        nodes_found, pieces_found = [], []
        for length, (hashes, numbers, likely) in self.by_length.items():
            fits = room[start] >= length
            start, value = start[fits], value[fits]
            value = value * STEP + letters[start + length - 1]
            maybe = np.flatnonzero(likely[value * STEP >> np.uint64(64 - FILTER_BITS)])
            spot = np.minimum(np.searchsorted(hashes, value[maybe]), len(hashes) - 1)
            known = hashes[spot] == value[maybe]
            begin, pieces = start[maybe[known]], numbers[spot[known]]
            if length == 1:
                every = self.size + letters.astype(np.int32)
                every[begin] = pieces
                begin, pieces = start, every
            nodes_found.append(begin + word[begin] + length)
            pieces_found.append(pieces)
        node = np.concatenate(nodes_found)
        order = np.argsort(node, kind="stable")
        node, found = node[order], np.concatenate(pieces_found)[order].astype(np.int32)
        counts = np.bincount(node, minlength=int(last[-1]) + 1)
        ends = np.cumsum(counts)
        place = np.arange(len(ends)) - np.repeat(last - sizes, sizes + 1)
        before = node - self._length(found)
        logs = np.where(found < self.size, self.logs[np.minimum(found, self.size - 1)], self._spelled(found) * self.byte_log)

        # All nodes at one distance from their word's start depend only on nearer ones.
        total = np.zeros(len(ends))
        nodes, steps = np.argsort(place, kind="stable"), np.argsort(place[node], kind="stable")
        node_ends, step_ends = np.cumsum(np.bincount(place)), np.cumsum(np.bincount(place[node]))
        for at in range(1, len(node_ends)):
            here = nodes[node_ends[at - 1] : node_ends[at]]
            into = steps[step_ends[at - 1] : step_ends[at]]
            sums, many = total[before[into]] + logs[into], counts[here]
            groups = np.cumsum(many) - many
            top = np.maximum.reduceat(sums, groups)
            total[here] = top + np.log(np.add.reduceat(np.exp(sums - np.repeat(top, many)), groups))

        # Added up piece by piece within a node, so that a word's shares don't depend on its neighbours here.
        shares = np.exp(total[before] + logs - total[node])
        starts = ends - counts
        for rank in range(1, int(counts.max())):
            more = starts[counts > rank] + rank
            shares[more] += shares[more - 1]
        shares[ends[counts > 0] - 1] = 2.0  # a draw never passes the last piece

        nodes = (last + len(self.first) - 1).tolist()
        first = np.concatenate([self.first, ends + len(self.pieces)])
        pieces, shares = np.concatenate([self.pieces, found]), np.concatenate([self.shares, shares])
        self.first, self.pieces, self.shares = first, pieces, shares
        self.words.update(zip(words, nodes))
        if len(pieces) <= KEPT_PIECES:
            self.kept = len(self.words), len(first), len(pieces)

    def encode_all(self, texts: list[str | None], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of each whole text: all ids, and where each text's ids start and end.

        Each draw depends only on the text's key and the place in the text.
        """
        cut = [WORDS.findall(" " + text) if text else [] for text in texts]
        words = [word for found in cut for word in found]
        if len(self.pieces) > REMEMBERED_PIECES:
            self._forget()
        new = [*dict.fromkeys(filterfalse(self.words.__contains__, words))]
        if new:
            self.learn(new)
        characters = np.array([len(text) + 1 if text else 0 for text in texts], np.int64)
        text_ends = np.cumsum(characters)
        seeds = scramble(np.array([key & (1 << 64) - 1 for key in keys], np.uint64))
        seeds -= (text_ends - characters).astype(np.uint64) * STEP
        seed = np.repeat(seeds, [len(found) for found in cut])
        place = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        node = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

        # Backward sampling: all words take one step towards their starts at a time.
        drawn = np.full(int(characters.sum()) + 1, -1, np.int32)
        while len(node):
            draw = (scramble(seed + place.astype(np.uint64) * STEP) >> np.uint64(11)) * 2.0**-53
            pick = self.first[node]
            behind = np.flatnonzero(self.shares[pick] <= draw)
            while len(behind):
                pick[behind] += 1
                behind = behind[self.shares[pick[behind]] <= draw[behind]]
            piece = self.pieces[pick]
            drawn[place] = piece
            length = self._length(piece)
            node, place = node - length, place - length
            going = self.first[node] < self.first[node + 1]
            node, place, seed = node[going], place[going], seed[going]

        places = np.flatnonzero(drawn >= 0)
        pieces = drawn[places]
        spelled = self._spelled(pieces)
        id_ends = np.concatenate([[0], np.cumsum(spelled)])
        ids, rare = np.repeat(pieces, spelled), pieces >= self.size
        if rare.any():
            letters = "".join(map(chr, (pieces[rare] - self.size).tolist())).encode("utf-8", "surrogatepass")
            ids[np.repeat(rare, spelled)] = self.byte_ids[np.frombuffer(letters, np.uint8)]
        bounds = np.concatenate([[0], np.searchsorted(places, text_ends, side="right")])
        return ids, id_ends[bounds]

    def encode(self, text: str | None, key: int) -> list[int]:
        """A segmentation of one text."""
        return self.encode_all([text], [key])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def piece_sampler(path: str, sharpness: float = 1.0) -> PieceSampler:
    """The process's sampler for a model: later tasks of a reused Python worker know the words of earlier ones."""
    return remembered(("piece sampler", path, sharpness), lambda: PieceSampler(path, sharpness))


def encode_pieces(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", sharpness: float = 1.0
) -> DataFrame:
    """``id``, ``pieces`` (ids) and ``restored`` (true if they decode to the text) for every row of ``docs``.

    Rows with one id and one text are cut alike. NULL and empty texts have no pieces and decode to an
    empty text. Repeated rows and rows without an id each get a row; no rows give none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model, sharpness)
        for batch in batches:
            sums = [*accumulate(map(len, (text or "" for text in batch["text"].to_pylist())))]
            at = 0
            while at < len(batch):
                upto = max(at + 1, bisect_right(sums, (sums[at - 1] if at else 0) + BATCH_CHARACTERS))
                part = batch.slice(at, upto - at)
                texts, at = part["text"].to_pylist(), upto
                ids, ends = sampler.encode_all(texts, part["key"].to_pylist())
                cuts = zip(ends.tolist(), ends[1:].tolist())
                restored = [sampler.decode(ids[a:b].tolist()) == (text or "") for text, (a, b) in zip(texts, cuts)]
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["id"], pieces, pa.array(restored)], ["id", "pieces", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``id`` and ``text`` of what ``encode_pieces`` returned."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model)
        for batch in batches:
            texts = [sampler.decode(ids or []) for ids in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "pieces").mapInArrow(decode, f"id {kind}, text string")


def sampled_segmentations(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every text of ``<base>/documents``, and whether it decodes to the text.

    ``model`` defaults to the SentencePiece file in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_pieces(read_table(spark, base, "documents"), model)
    return found.select(F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces", "restored")
