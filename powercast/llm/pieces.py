"""SentencePiece encoding and decoding by a max-plus scan.

A text becomes the sequence of vocabulary pieces with the largest sum of scores.
A giant document is cut into chunks.  Every chunk yields a matrix: the best
score from each state at its start to each state at its end, the state being how
many characters a piece reaches over the border.  The matrices are combined in
pairs, which is associative, down to one; going back up fixes the state at every
border, and then each chunk is traced back on its own.

Shorter documents are solved many at a time.  No piece has a space after another
sign, so words, each with all the spaces before it, are independent, and each
distinct one is solved once.  Giant words (encoded data) are cut into chunks too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space inside pieces; the character itself, in a text, goes as bytes.
SPACE, LITERAL = 0x2581, 0x110000
#: Fills up the last chunk.
BLANK = 0x110001
CHUNK = 128
#: Chunks solved, or pairs of chunks combined, at a time.
TOGETHER = 1024
#: Documents of at least so many characters are solved in chunks.
GIANT = 1 << 16
#: Bytes of text encoded at a time: each distinct word in them is solved once.
PART = 1 << 24
#: Bytes of those texts split into words, or of distinct words solved, at a time.
SLICE = 1 << 20
#: Characters of words of about one length solved at a time.
CELLS = 100_000
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """Pieces by hash: ids and scores, and the bytes of every id.

    ``first`` has the place of the first hash that begins with given 20 bits, or
    -1, and ``crowd`` is how many do at most; one more hash ends the list.
    """

    hashes: np.ndarray
    first: np.ndarray
    crowd: int
    ids: np.ndarray
    scores: np.ndarray
    unknown: float
    longest: int
    as_bytes: list[bytes]
    byte_ids: np.ndarray

    def _look_up(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the hashes of known pieces, and their ids and scores."""
        at = self.first.take((hashed >> np.uint64(44)).astype(np.int64))
        likely = np.flatnonzero(at >= 0)
        at, wanted = at[likely], hashed[likely]
        for _ in range(self.crowd - 1):
            at += self.hashes[at] < wanted
        found = self.hashes[at] == wanted
        return likely[found], self.ids[at[found]], self.scores[at[found]]

    def _chart(self, codes: np.ndarray, starts: int, chunk: int):
        """Best score to each place of each row from each start, and the last piece's length and id."""
        rows, width = codes.shape
        sums = np.zeros((width + 1, rows), np.uint64)
        for p in range(width):
            sums[p + 1] = sums[p] * BASE + codes[:, p].astype(np.uint64) + np.uint64(1)
        best = np.full((width + 1, starts, rows), -np.inf)
        for s in range(starts):
            best[s, s] = 0
        length = np.zeros((width + 1, starts, rows), np.uint8)
        piece = np.full((self.longest + 1, width + 1, rows), -1, np.int32)
        power = np.cumprod(np.append(np.uint64(1), np.full(self.longest, BASE)))
        for p in range(1, width + 1):
            for n in range(1, min(self.longest, p) + 1):
                if p - n >= chunk:
                    continue
                known, ids, score = self._look_up((sums[p] - sums[p - n] * power[n]) * BASE)
                piece[n, p, known] = ids
                if n == 1:
                    single = np.where(codes[:, p - 1] == BLANK, 0.0, self.unknown)
                    single[known] = score
                    best[p] = np.maximum(best[p], best[p - 1] + single)
                    length[p] = 1
                elif len(known):
                    reached, before = best[p - n][:, known] + score, best[p][:, known]
                    best[p][:, known] = np.maximum(reached, before)
                    length[p][:, known] = np.where(reached > before, n, length[p][:, known])
        return best, length, piece

    @staticmethod
    def _trace(length, piece, start, end) -> np.ndarray:
        """Id of the piece that begins at each place of each row; -2 where none does, -1 if unknown."""
        width, rows = length.shape[0] - 1, np.arange(length.shape[2])
        out = np.full((len(rows), width), -2, np.int32)
        at = end.copy()
        while (open_ := np.flatnonzero(at > start)).size:
            n = length[at[open_], start[open_], open_].astype(np.int64)
            out[open_, at[open_] - n] = piece[n, at[open_], open_]
            at[open_] -= n
        return out

    def _solve_words(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        _, length, piece = self._chart(codes, 1, codes.shape[1])
        return self._trace(length, piece, np.zeros(len(codes), np.int64), lengths)

    def solve_giant(self, codes: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
        """Ids by starting place, as for words, for one long sequence."""
        over = self.longest - 1
        count = -(-len(codes) // chunk)
        filled = np.full(count * chunk + over, BLANK, np.int32)
        filled[:len(codes)] = codes
        table = np.lib.stride_tricks.sliding_window_view(filled, chunk + over)[::chunk]
        starts, ends, out = np.zeros(count, np.int64), np.zeros(count, np.int64), []
        parts = [slice(i, i + TOGETHER) for i in range(0, count, TOGETHER)]
        level = np.concatenate([self._chart(table[s], over + 1, chunk)[0][chunk:].transpose(2, 1, 0) for s in parts])
        levels = []
        while len(level) > 1:
            pairs = len(level) // 2
            best, middle = np.empty_like(level[:pairs]), np.empty(level[:pairs].shape, np.uint8)
            for i in range(0, pairs, TOGETHER):
                some = level[2 * i:2 * min(i + TOGETHER, pairs)]
                through = some[0::2, :, :, None] + some[1::2, None, :, :]
                best[i:i + TOGETHER], middle[i:i + TOGETHER] = through.max(axis=2), through.argmax(axis=2)
            levels.append((len(level), middle))
            level = np.concatenate([best, level[2 * pairs:]])
        first, last = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for size, middle in reversed(levels):
            pairs = size // 2
            between = middle[np.arange(pairs), first[:pairs], last[:pairs]]
            starts, ends = np.empty(size, np.int64), np.empty(size, np.int64)
            starts[0:2 * pairs:2], starts[1:2 * pairs:2] = first[:pairs], between
            ends[0:2 * pairs:2], ends[1:2 * pairs:2] = between, last[:pairs]
            starts[2 * pairs:], ends[2 * pairs:] = first[pairs:], last[pairs:]
            first, last = starts, ends
        for s in parts:
            _, length, piece = self._chart(table[s], over + 1, chunk)
            out.append(self._trace(length, piece, first[s], chunk + last[s])[:, :chunk])
        return np.concatenate(out).reshape(-1)[:len(codes)]

    def _with_bytes(self, ids: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids in order, and how many each place has: a character without a piece has one a byte."""
        many = (ids != -2).astype(np.int32)
        lone = np.flatnonzero(ids == -1)
        signs, which = np.unique(codes[lone], return_inverse=True)
        coded = [chr(SPACE if c == LITERAL else c).encode() for c in signs]
        size = np.array([len(c) for c in coded], np.int32)
        many[lone] = size[which]
        out = np.repeat(ids, many)
        at = (np.cumsum(many) - many)[lone]
        for i in range(4):
            has = size[which] > i
            byte = np.array([c[i] if i < len(c) else 0 for c in coded], np.int64)
            out[at[has] + i] = self.byte_ids[byte[which[has]]]
        return out, many

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each has.

        Each word follows a space, besides those that it begins with itself.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = _codes("".join(f" {w}" for w in words))
        starts = np.cumsum(lengths) - lengths
        solved = np.full(len(codes), -2, np.int32)
        low = 0
        for high in (*range(1, 17), 20, 24, 32, 64, 128, 256, 512, 1024):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            for some in np.array_split(rows, -(-len(rows) * high // CELLS) or 1):
                if len(some):
                    at = starts[some][:, None] + np.arange(high)
                    inside = np.arange(high) < lengths[some][:, None]
                    ids = self._solve_words(np.where(inside, codes[np.minimum(at, len(codes) - 1)], BLANK),
                                            lengths[some])
                    solved[at[inside]] = ids[inside]
            low = high
        for i in np.flatnonzero(lengths > low):
            solved[starts[i]:starts[i] + lengths[i]] = self.solve_giant(codes[starts[i]:starts[i] + lengths[i]])
        ids, many = self._with_bytes(solved, codes)
        return ids, np.add.reduceat(many, starts) if len(words) else many

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; null for null, none for an empty text."""
        done = [ids for part in in_parts(texts) for ids in self._encode_part(part)]
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    def _encode_part(self, texts: pa.Array) -> Iterator[pa.Array]:
        begin = 0
        giant = pc.fill_null(pc.greater_equal(pc.utf8_length(texts), GIANT), False)
        for i in np.flatnonzero(giant.to_numpy(zero_copy_only=False)).tolist():
            yield from self._encode_by_words(texts[begin:i])
            yield self._encode_giant(texts[i].as_py())
            begin = i + 1
        yield from self._encode_by_words(texts[begin:])

    def _encode_giant(self, text: str) -> pa.Array:
        codes = _codes(f" {text}")
        ids, _ = self._with_bytes(self.solve_giant(codes), codes)
        return pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids, pa.int32()))

    def _encode_by_words(self, texts: pa.Array) -> Iterator[pa.Array]:
        if not len(texts):
            return
        slices = in_parts(texts, SLICE)
        coded, word_ends = zip(*map(_split, slices))
        coded = pa.chunked_array(coded).unify_dictionaries()
        words = coded.chunk(0).dictionary
        solved = [self.encode_words(some.to_pylist()) for some in in_parts(words, SLICE) or [words]]
        ids, many = map(np.concatenate, zip(*solved))
        begin = np.cumsum(many, dtype=np.int32) - many
        for some, places, ends in zip(slices, coded.chunks, word_ends):
            yield _put_together(some, places.indices.to_numpy(), ends, ids, begin, many)

    def decode(self, ids) -> str:
        return b"".join(map(self.as_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _codes(text: str) -> np.ndarray:
    """Characters of ``text`` as the vocabulary has them."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int32)
    codes[codes == SPACE] = LITERAL
    codes[codes == ord(" ")] = SPACE
    return codes


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of all texts, each with all the spaces before it but one, and where each text ends."""
    lists = pc.split_pattern(texts.cast(pa.large_string()), " ")
    coded = pc.list_flatten(lists).dictionary_encode()
    words, places = coded.dictionary, coded.indices.to_numpy()
    word_ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    # an empty word is one more space before the next word of its text, if there is one
    closed = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[places]
    closed[word_ends[word_ends > 0] - 1] = True
    last = np.flatnonzero(closed)
    spaces = np.diff(last, prepend=-1) - 1
    places, spaced = places[last], np.flatnonzero(spaces)
    more, which = np.unique(spaces[spaced] * len(words) + places[spaced], return_inverse=True)
    places[spaced] = len(words) + which
    longer = [" " * (m // len(words)) + words[m % len(words)].as_py() for m in more.tolist()]
    words = pa.concat_arrays([words, pa.array(longer, pa.large_string())])
    return pa.DictionaryArray.from_arrays(pa.array(places), words), np.append(0, np.cumsum(closed))[word_ends]


def _put_together(texts: pa.Array, places: np.ndarray, word_ends: np.ndarray, ids: np.ndarray, begin: np.ndarray,
                  many: np.ndarray) -> pa.Array:
    """Ids of each text from those of its words: ``many`` in ``ids`` from ``begin``, by the word's number."""
    size = many[places]
    size[word_ends[pc.fill_null(pc.equal(texts, ""), False).to_numpy(zero_copy_only=False)] - 1] = 0
    ends = np.cumsum(size, dtype=np.int32)
    flat = ids.take(np.repeat(begin[places] - ends + size, size) + np.arange(size.sum(), dtype=np.int32))
    offsets = np.append(np.int32(0), ends)[np.append(0, word_ends)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()), mask=texts.is_null())


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """``scores`` as they are, or by Zipf's law where they are ranks: whole numbers."""
    return -np.log(2 + np.abs(scores)) if (scores == np.round(scores)).all() else scores


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model file.

    Scores are log-probabilities.  A model built by merges stores only the rank of
    a piece, as a negative whole number, which Zipf's law turns into one.  A model
    with pieces that go on after the end of a word is refused, as words would not
    be independent.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    as_bytes, byte_ids, found = [], np.zeros(256, np.int32), {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        as_bytes.append(b"" if model.is_control(i) or model.is_unknown(i) else
                        piece.replace(chr(SPACE), " ").encode())
        if model.is_byte(i):
            as_bytes[i] = bytes([int(piece[1:-1], 16)])
            byte_ids[as_bytes[i][0]] = i
        elif as_bytes[i] and not model.is_unused(i):
            if chr(SPACE) in piece.lstrip(chr(SPACE)):
                raise ValueError(f"piece {i} has a space after another sign")
            hashed = 0
            for c in piece:
                hashed = (hashed * int(BASE) + ord(c) + 1) % (1 << 64)
            found[hashed * int(BASE) % (1 << 64)] = (i, model.get_score(i), len(piece))
    hashes = sorted(found)
    scores = log_probabilities(np.array([found[h][1] for h in hashes]))
    begin, at, count = np.unique([h >> 44 for h in hashes], return_index=True, return_counts=True)
    first = np.full(1 << 20, -1, np.int32)
    first[begin] = at
    return Pieces(np.array([*hashes, (1 << 64) - 1], np.uint64), first, int(count.max()), np.array([found[h][0] for h in hashes], np.int32), scores,
                  float(scores.min()) - 10, max(n for _, _, n in found.values()), as_bytes, byte_ids)


def in_parts(texts: pa.Array, size: int | None = None) -> list[pa.Array]:
    """``texts`` in slices of about ``size`` bytes, by default ``PART``, or one text where it is longer."""
    past = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // (size or PART)
    cuts = [0, *(np.flatnonzero(np.diff(past)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]


def encode_texts(docs: DataFrame, pieces: Pieces, text: str = "text", name: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each text; null for null, an empty array for an empty text."""
    held = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return held.value.encode(column)

    return docs.select("*", encode(F.col(text)).alias(name))


def decode_texts(docs: DataFrame, pieces: Pieces, ids: str = "pieces", name: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of piece ids: exactly the text that was encoded."""
    held = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if not row.is_valid else held.value.decode(row.values.to_numpy().tolist())
                         for row in column], pa.string())

    return docs.select("*", decode(F.col(ids)).alias(name))
