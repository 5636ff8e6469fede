"""SentencePiece encoding and decoding. Encoding is a single Viterbi pass driven by an Aho-Corasick automaton.

At each character, the automaton's output links enumerate the pieces ending there, and each match relaxes
the best score for that position. For a unigram model this is the standard best-path search. BPE scores are
merge priorities, so maximizing their sum does not reproduce BPE. However, a sequence of pieces is the BPE
output if and only if every adjacent pair, re-encoded in isolation, yields the same two pieces. For BPE
models, transitions are therefore restricted to such pairs, and the same pass produces the model's exact IDs.
"""

import math
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spokehouse.llm.columns import with_struct_fields
from spokehouse.llm.piece_model import PieceType, Piece, PieceModel
from spokehouse.llm.workers import initialize_executors, make_batched_text_udf

_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
_UNKNOWN_PENALTY = 10
_ID_BITS = 24
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_TEXT_LENGTH = 64


class _BoundedCache(dict):
    """Memoization cache that skips long string keys and is cleared when full."""

    def __init__(self, function: Callable[[Any], Any]):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= _MAX_CACHED_TEXT_LENGTH:
            self[key] = value
        return value


class PieceAutomaton:
    """Aho-Corasick automaton with trie transitions in ``moves`` and failure links in ``fallback``.

    ``output[state]`` is the longest piece ending at that state, as ``(id, length, link)``. The output link
    points to the next shorter match, or is None at the end of the chain.
    """

    def __init__(self, piece_ids: Mapping[str, int]):
        self.moves: list[dict[str, int]] = [{}]
        terminals: dict[int, tuple[int, int]] = {}
        for text, piece_id in piece_ids.items():
            state = 0
            for character in text:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
            terminals[state] = piece_id, len(text)

        self.fallback = [0] * len(self.moves)
        self.output: list[tuple | None] = [None] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            output_link = self.output[self.fallback[state]]
            self.output[state] = (
                (*terminals[state], output_link) if state in terminals else output_link
            )
            for character, child in self.moves[state].items():
                self.fallback[child] = self._step(self.fallback[state], character)
                queue.append(child)

    def _step(self, state: int, character: str) -> int:
        while state and character not in self.moves[state]:
            state = self.fallback[state]
        return self.moves[state].get(character, 0)


class PieceCodec:
    """Encoder and decoder for individual strings.

    An out-of-vocabulary character falls back to its UTF-8 bytes, or to the unknown piece if the model has no byte pieces.
    A literal whitespace marker in the input is out of vocabulary, so it round-trips instead of decoding to a space.
    """

    def __init__(self, model: PieceModel):
        self._is_bpe = model.is_bpe
        self._prefix = " " if model.adds_space else ""
        self._texts, self._scores, piece_types = zip(*model.pieces)
        self._surfaces = pa.array(map(_surface, model.pieces), pa.binary())
        self._ids = {
            text: i
            for i, text in enumerate(self._texts)
            if piece_types[i] is PieceType.NORMAL
        }
        self._byte_ids = {
            _surface(piece)[0]: i
            for i, piece in enumerate(model.pieces)
            if piece.kind is PieceType.BYTE
        }
        self._unknown = piece_types.index(PieceType.UNKNOWN)
        self._unknown_score = min(self._scores) - _UNKNOWN_PENALTY
        self._word = _word_pattern(self._ids)
        reachable_ids = {
            text: i
            for text, i in self._ids.items()
            if not model.is_bpe or self._merged(text) == [text]
        }
        self._automaton = PieceAutomaton(reachable_ids)
        self._words, self._may_follow = _BoundedCache(self._encode_word), _BoundedCache(
            self._stay_apart
        )

    def encode(self, text: str) -> np.ndarray:
        words = self._word.findall(text and self._prefix + text)
        ids = np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.intc)
        return (
            ids
            if self._byte_ids
            else ids[(ids != self._unknown) | (np.diff(ids, prepend=-1) != 0)]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode IDs, dropping control pieces. Out-of-range IDs decode as unknown, and invalid UTF-8 as U+FFFD."""
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        )
        (joined,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(ids)], surfaces), b""
        ).to_pylist()
        return joined.decode(errors="replace").removeprefix(self._prefix)

    def _encode_word(self, word: str) -> bytes:
        path, ids, end = self._viterbi(word), array("i"), len(word)
        while end:
            _, piece_id, length = path[end]
            if piece_id == self._unknown and self._byte_ids:
                ids.extend(
                    [self._byte_ids[byte] for byte in reversed(word[end - 1].encode())]
                )
            else:
                ids.append(piece_id)
            end -= length
        ids.reverse()
        return ids.tobytes()

    def _viterbi(self, word: str) -> list[tuple[float, int, int]]:
        """Return ``(score, last piece ID, last piece length)`` for the best path to each position."""
        moves = self._automaton.moves
        fallback = self._automaton.fallback
        output = self._automaton.output
        scores = self._scores
        unknown_id = self._unknown
        is_bpe = self._is_bpe
        may_follow = self._may_follow
        path, state = [(0.0, unknown_id, 0)], 0
        for character in word:
            while state and character not in moves[state]:
                state = fallback[state]
            state = moves[state].get(character, 0)
            best, link = None, output[state]
            while link:
                piece_id, length, link = link
                score, previous_id, _ = path[-length]
                if is_bpe:
                    if may_follow[previous_id << _ID_BITS | piece_id]:
                        # The BPE segmentation is unique, so no other transition to this position is valid.
                        best, link = (score, piece_id, length), None
                elif best is None or score + scores[piece_id] > best[0]:
                    best = score + scores[piece_id], piece_id, length
            if (
                best is None
                or not is_bpe
                and length > 1
                and path[-1][0] + self._unknown_score > best[0]
            ):
                best = path[-1][0] + self._unknown_score, unknown_id, 1
            path.append(best)
        return path

    def _stay_apart(self, packed_pair: int) -> bool:
        left_id, right_id = divmod(packed_pair, 1 << _ID_BITS)
        texts = [self._texts[left_id], self._texts[right_id]]
        return left_id == self._unknown or self._merged("".join(texts)) == texts

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the text of one or two pieces, highest score first and leftmost on ties."""
        symbols = list(text)
        while True:
            best_score, best_index = -math.inf, None
            for i in range(len(symbols) - 1):
                piece_id = self._ids.get(symbols[i] + symbols[i + 1])
                if piece_id is not None and self._scores[piece_id] > best_score:
                    best_score, best_index = self._scores[piece_id], i
            if best_index is None:
                return symbols
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenization regex that never splits a piece, so words can be encoded and cached independently.

    It splits before spaces, and between letters and characters that never share a piece with them.
    """
    charsets = [set(piece.lstrip(" ")) for piece in pieces]
    if any(" " in charset for charset in charsets):
        return re.compile(".+", re.DOTALL)
    letters = {
        *ascii_letters,
        *(
            character
            for charset in charsets
            if len(charset) > 1
            for character in charset
        ),
    }
    letters = set(filter(str.isalpha, letters))
    while (
        new_chars := set().union(
            *(charset for charset in charsets if not charset.isdisjoint(letters))
        )
        - letters
    ):
        letters |= new_chars
    char_class = re.escape("".join(sorted(letters)))
    return re.compile(f" *+(?:[{char_class}]+|[^ {char_class}]+)| +")


def _surface(piece: Piece) -> bytes:
    if piece.kind is PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: _UNKNOWN_SURFACE}
        .get(piece.kind, piece.text)
        .encode()
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``text`` in full, adding ``piece_ids``, ``n_pieces`` and ``round_trips`` (whether decoding restores it).

    Empty text yields no pieces, and null text yields null IDs and a count of 0; both round-trip. No BOS or EOS
    piece is added. Ties between paths go to the one with the longest last piece. Rows are encoded independently.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(PieceCodec(model))

    def encode_text(text: str | None) -> tuple:
        if text is None:
            return None, 0, True
        ids = codec.value.encode(text)
        return ids, len(ids), codec.value.decode(ids) == text

    schema = "piece_ids array<int>, n_pieces bigint, round_trips boolean"
    return with_struct_fields(
        docs,
        make_batched_text_udf(
            spark, lambda texts: list(map(encode_text, texts)), schema
        )("text"),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, which is null for a null array. See ``PieceCodec.decode``."""
    spark = df.sparkSession
    initialize_executors(spark)
    codec = spark.sparkContext.broadcast(PieceCodec(model))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = (
            (
                codec.value.decode(ids.values.fill_null(-1).to_numpy())
                if ids.is_valid
                else None
            )
            for ids in id_lists
        )
        return pa.array(texts, pa.string())

    return df.withColumn("text", arrow_udf(decode_batch, "string")("piece_ids"))
