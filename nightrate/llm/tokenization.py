"""Backtracking SentencePiece encoder and the corresponding decoder.

A sequence of pieces equals the BPE output if and only if every adjacent pair is unchanged when re-encoded on its own.
Instead of applying merges to the text, the encoder therefore takes the longest matching piece, checks that it is
compatible with the previous piece, and falls back to shorter ones. Dead-end positions are recorded in a bitfield and
never retried, which keeps the running time linear in the text length.

Texts are split into words between characters that are never adjacent in a piece, since no merge can cross such a
boundary. Backtracking is then vectorized over the distinct words of a batch, so each step is a few array operations.
"""

import re
from itertools import chain, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from nightrate.llm.batches import map_texts
from nightrate.llm.piece_model import SPACE_SYMBOL, PieceType, PieceModel

_TEXT_BYTES_PER_BATCH = 2_500_000
_PAIR_CACHE_SIZE = 1_000_000
_NO_PIECE = -1
# Longer words are encoded individually so that a single straggler does not keep the vectorized loop running.
_LONG_WORD_THRESHOLD = 48
# Never occurs in valid UTF-8. Sentinel for a control id, which ends a run of byte pieces without adding text.
_CONTROL_MARK = b"\xff"


def encode_texts(
    docs: DataFrame, model: PieceModel, with_ends: bool = True
) -> DataFrame:
    """Add or replace ``token_ids``, the untruncated encoding of ``text``, with BOS and EOS ids if ``with_ends``.

    Null text is treated as empty. Rows are processed independently, so document ids may be null, duplicate rows get
    the same result and empty input returns no rows.
    """
    encoder = Encoder(model, with_ends)
    return docs.withColumn(
        "token_ids",
        map_texts(encoder.encode, "array<int>", piece_bytes=_TEXT_BYTES_PER_BATCH),
    )


def decode_ids(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Nulls are preserved, and out-of-vocabulary ids raise an error."""
    decoder = Decoder(model)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return decode(token_ids)


def round_trip_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode like ``encode_texts``, also adding ``packed_ids`` (little-endian 32-bit integers) and ``decoded_text``.

    Selecting the ids alongside a separate ``decode_ids`` call would make Spark encode every text twice.
    """
    encoder, decoder = Encoder(model), Decoder(model)
    column_types = {
        "token_ids": "array<int>",
        "packed_ids": "binary",
        "decoded_text": "string",
    }

    def round_trip_batch(texts: list[bytes]) -> pa.Array:
        ids = encoder.encode(texts)
        packed = pa.array(
            [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [ids, packed, decoder.decode(ids)], list(column_types)
        )

    result_type = f"struct<{', '.join(map(' '.join, column_types.items()))}>"
    result = map_texts(round_trip_batch, result_type, piece_bytes=_TEXT_BYTES_PER_BATCH)
    return docs.withColumns({name: result[name] for name in column_types})


class Encoder:
    """Encodes batches of texts, caching the compatibility of piece pairs."""

    def __init__(self, model: PieceModel, with_ends: bool = True) -> None:
        vocab = {
            piece.text: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        alphabet = {
            char: code for code, char in enumerate(sorted(set("".join(vocab))), start=1)
        }
        if not vocab.keys() >= alphabet.keys():
            raise ValueError("Every character of a piece must be a piece itself.")
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            text: model.pieces[piece_id].score for text, piece_id in vocab.items()
        }
        reachable = {
            text: piece_id
            for text, piece_id in vocab.items()
            if self._merged(text) == [text]
        }

        self._lengths = np.array([len(text) for text in self._texts])
        self._shorter = np.array(
            [_longest_prefix_id(text, reachable) for text in self._texts]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text in filter(lambda text: len(text) > 1, reachable):
            self._automaton.add_word(text, reachable[text])
        self._automaton.make_automaton()

        # Map characters to their alphabet codes. Unknown characters get code 0 and use byte fallback.
        self._codes = np.zeros(max(map(ord, alphabet)) + 2, np.int32)
        self._codes[list(map(ord, alphabet))] = list(alphabet.values())
        self._letter_ids = np.array([_NO_PIECE, *map(vocab.get, alphabet)])
        bigrams = {
            (alphabet[left], alphabet[right])
            for text in vocab
            for left, right in pairwise(text)
        }
        self._neighbors = np.array(
            [left * len(self._letter_ids) + right for left, right in bigrams], np.int32
        )

        self._byte_ids = {
            piece.byte: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._prefix = " " if model.dummy_prefix else ""
        self._ends = [model.begin_id, model.end_id] if with_ends else []
        self._verdicts: dict[int, bool] = {}

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        prefixed = [
            self._prefix + _decode_utf8_lossy(text) if text else "" for text in texts
        ]
        code_points = np.frombuffer(
            "".join(prefixed).replace(" ", SPACE_SYMBOL).encode("utf-32-le"), np.uint32
        )
        text_starts = np.cumsum([0, *map(len, prefixed)])
        word_starts = self._word_starts(code_points, text_starts)

        buffers = [
            None,
            pa.py_buffer(word_starts * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(word_starts, text_starts)]
        if self._ends:
            ids = np.insert(ids, offsets.repeat(2)[1:-1], self._ends * len(texts))
            offsets = offsets + 2 * np.arange(len(offsets), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def _word_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return the boundaries that no piece can span, including the end of the input."""
        codes = self._codes.take(code_points, mode="clip")
        spanned = np.zeros(len(code_points) + 1, bool)
        is_known_bigram = np.zeros(len(self._letter_ids) ** 2, bool)
        is_known_bigram[self._neighbors] = True
        spanned[1:-1] = is_known_bigram.take(
            codes[:-1] * len(self._letter_ids) + codes[1:]
        )
        spanned[text_starts] = False
        return np.flatnonzero(~spanned)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each UTF-32 encoded word."""
        joined = b"".join(words.to_numpy(zero_copy_only=False))
        text = joined.decode("utf-32-le")
        code_points = np.frombuffer(joined, np.uint32)
        bounds = np.append(
            0, np.cumsum(pc.binary_length(words).to_numpy() // code_points.itemsize)
        )
        longest = self._longest_matches(text, code_points, bounds)
        starts, stops = bounds[:-1], bounds[1:]
        is_known = longest[starts] != _NO_PIECE
        is_long = stops - starts > _LONG_WORD_THRESHOLD
        selected = self._backtrack_together(
            longest, starts[is_known & ~is_long], stops[is_known & ~is_long]
        )
        for start, stop in zip(starts[is_long], stops[is_long]):
            selected[start:stop] = self._backtrack(longest[start:stop].tolist())

        fallback = [
            (pos, self._byte_ids[byte])
            for pos in starts[~is_known].tolist()
            for byte in text[pos].encode()
        ]
        byte_positions, byte_ids = np.array(fallback, int).reshape(-1, 2).T
        positions = np.flatnonzero(selected != _NO_PIECE)
        ids = np.insert(
            selected[positions], np.searchsorted(positions, byte_positions), byte_ids
        )
        offsets = np.searchsorted(positions, bounds) + np.searchsorted(
            byte_positions, bounds
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def _longest_matches(
        self, text: str, code_points: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest piece that starts at each position and ends within the same word."""
        longest = self._letter_ids[self._codes.take(code_points, mode="clip")]
        last, piece = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
            .reshape(-1, 2)
            .T
        )
        start = last + 1 - self._lengths[piece]
        within_word = last < bounds[1:].repeat(np.diff(bounds))[start]
        np.maximum.at(
            longest,
            start[within_word],
            (self._lengths[piece] * len(self._texts) + piece)[within_word],
        )
        return np.fmod(longest, len(self._texts))

    def _backtrack(self, longest: list[int]) -> list[int]:
        """Find a word's unique sequence of compatible pieces, and return the piece starting at each position, if any.

        Each step advances past the candidate piece, tries a shorter one, or, when no candidates remain, backtracks
        to shorten the previous piece.
        """
        selected = [_NO_PIECE] * len(longest)
        failed = bytearray(len(longest) // 8 + 1)
        path = []
        pos, piece = 0, longest[0]
        while True:
            selected[pos], end = piece, pos + len(self._texts[piece])
            if piece == _NO_PIECE:
                failed[pos >> 3] |= 1 << (pos & 7)
                pos = path.pop()
                piece = int(self._shorter[selected[pos]])
            elif failed[end >> 3] >> (end & 7) & 1 or (
                path and not self._compatible(selected[path[-1]], piece)
            ):
                piece = int(self._shorter[piece])
            elif end < len(longest):
                path.append(pos)
                pos, piece = end, longest[end]
            else:
                return selected

    def _backtrack_together(
        self, longest: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized ``_backtrack`` over many words, taking one step per word in each iteration."""
        candidates = longest.copy()
        previous = np.zeros(len(longest) + 1, int)
        visited = np.zeros(len(longest), bool)
        failed = np.zeros(len(longest) // 8 + 1, np.uint8)
        pos = starts
        while len(pos):
            visited[pos] = True
            piece = candidates[pos]
            exhausted = piece == _NO_PIECE
            np.bitwise_or.at(
                failed,
                pos[exhausted] >> 3,
                (1 << (pos[exhausted] & 7)).astype(np.uint8),
            )
            end = np.where(exhausted, pos, pos + self._lengths[piece])
            is_valid = failed[end >> 3] >> (end & 7) & 1 == 0
            to_check = np.flatnonzero(is_valid & (pos > starts))
            is_valid[to_check] = self._all_compatible(
                candidates[previous[pos[to_check]]], piece[to_check]
            )

            previous[end[is_valid]] = pos[is_valid]
            pos = np.where(is_valid, end, np.where(exhausted, previous[pos], pos))
            candidates[pos[~is_valid]] = self._shorter[candidates[pos[~is_valid]]]
            active = pos < stops
            pos = pos[active]
            starts = starts[active]
            stops = stops[active]
        return np.where(visited, candidates, _NO_PIECE)

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unique_pairs, inverse = np.unique(
            left * len(self._texts) + right, return_inverse=True
        )
        left_ids, right_ids = np.divmod(unique_pairs, len(self._texts))
        return np.fromiter(
            map(self._compatible, left_ids.tolist(), right_ids.tolist()), bool
        )[inverse]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether re-encoding the concatenated text of two pieces yields the same two pieces."""
        is_compatible = self._verdicts.get(key := left * len(self._texts) + right)
        if is_compatible is None:
            if len(self._verdicts) >= _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            pair = [self._texts[left], self._texts[right]]
            is_compatible = self._verdicts[key] = self._merged("".join(pair)) == pair
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, taking the highest-scoring pair first and the leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        scores = [
            get_score(left + right, -inf) for left, right in zip(parts, parts[1:])
        ]
        while (best_score := max(scores, default=-inf)) > -inf:
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts


class Decoder:
    """Concatenates the surface forms of token ids and strips the dummy prefix space added during encoding."""

    def __init__(self, model: PieceModel) -> None:
        special = {
            PieceType.CONTROL: _CONTROL_MARK,
            PieceType.UNKNOWN: model.unknown_surface,
        }
        surfaces = [
            (
                bytes([min(piece.byte, _CONTROL_MARK[0] - 1)])
                if piece.kind == PieceType.BYTE
                else special.get(
                    piece.kind, piece.text.replace(SPACE_SYMBOL, " ").encode()
                )
            )
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = [piece.kind == PieceType.CONTROL for piece in model.pieces]
        self._has_prefix = [
            model.dummy_prefix and piece.text.startswith(SPACE_SYMBOL)
            for piece in model.pieces
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        surfaces = pa.ListArray.from_arrays(
            ids.offsets, self._surfaces.take(ids.values)
        )
        joined = pc.binary_join(surfaces, b"").to_pylist()
        return pa.array(
            [
                self._text(row, raw) if row.is_valid else None
                for row, raw in zip(ids, joined)
            ],
            pa.string(),
        )

    def _text(self, ids: pa.ListScalar, raw: bytes) -> str:
        non_control_ids = (
            piece_id
            for piece_id in ids.values.to_numpy()
            if not self._is_control[piece_id]
        )
        has_prefix = next(
            (self._has_prefix[piece_id] for piece_id in non_control_ids), False
        )
        return "".join(map(_decode_utf8_lossy, raw.split(_CONTROL_MARK)))[has_prefix:]


def _longest_prefix_id(text: str, vocab: dict[str, int]) -> int:
    return next(
        (
            vocab[text[:length]]
            for length in range(len(text) - 1, 0, -1)
            if text[:length] in vocab
        ),
        _NO_PIECE,
    )


def _decode_utf8_lossy(raw: bytes) -> str:
    """Decode UTF-8, emitting one replacement character for each byte that is not part of a valid sequence."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
