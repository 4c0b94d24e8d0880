"""Vectorized SentencePiece BPE encoding and decoding on flat NumPy arrays.

Pieces never span words, so each word is merged independently. The distinct words in a batch are
stored in one symbol array. Each sweep finds every word's best pair with a segmented minimum
(leftmost on ties), applies those merges together, and compacts the array, dropping finished words.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inclina.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    from_utf8,
    concat_ranges,
    wrap_texts,
    to_utf8,
)
from inclina.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# A merge is packed as rank * 2 ** 32 + merged piece id, so smaller values have higher priority.
_LOW_32_MASK = (1 << 32) - 1
_NO_MERGE = 1 << 62
_CODE_POINTS = 0x110000
# A word needs one sweep per merge. Above this many symbols, a heap gives the same result faster.
_MAX_SWEEP_WORD_LENGTH = 256


class PieceEncoder:
    """Encodes texts as ids. Out-of-vocabulary characters are ``~code_point`` until byte fallback."""

    def __init__(self, model: PieceModel):
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.types[piece_id] == NORMAL
        }
        _, ranks = np.unique(np.negative(model.scores), return_inverse=True)
        merges = sorted(
            (
                vocab[piece[:split]] << 32 | vocab[piece[split:]],
                int(ranks[piece_id]) << 32 | piece_id,
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        self._pairs, self._merges = np.array([*merges, (_NO_MERGE, _NO_MERGE)]).T.copy()
        self._characters = np.array(
            [(ord(p), piece_id) for p, piece_id in vocab.items() if len(p) == 1]
        ).T
        char_bigrams = {
            ord(a) << 32 | ord(b) for piece in vocab for a, b in pairwise(piece)
        }
        self._neighbours = pa.array(sorted(char_bigrams), pa.int64())
        self._byte_ids = np.array(
            [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._adds_space = model.adds_space

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of piece ids for each text."""
        words, text_offsets = self._words(texts)
        ids, word_offsets = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        lengths = np.diff(word_offsets)[word_indices]
        flat_ids = ids.astype(np.int32)[
            concat_ranges(word_offsets[word_indices], lengths)
        ]
        return to_list_array(flat_ids, lengths_to_offsets(lengths)[text_offsets])

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words at the start of each run of spaces."""
        if self._adds_space:
            texts = pc.if_else(pc.equal(texts, ""), "", wrap_texts(texts, " ", ""))
        data, offsets = to_utf8(texts)
        if SPACE_MARK.encode() in data:
            data, offsets = to_utf8(pc.replace_substring(texts, SPACE_MARK, " "))
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return from_utf8(data, word_offsets).dictionary_encode(), np.searchsorted(
            word_offsets, offsets
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            to_utf8(words)[0].decode().encode("utf-32-le"), np.int32
        )
        symbol_lookup = ~np.arange(_CODE_POINTS)
        symbol_lookup[self._characters[0]] = self._characters[1]
        symbols = symbol_lookup[code_points]
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())

        # A merged piece is stored at the position of its first character.
        keep_mask = np.zeros(len(symbols), bool)
        split_points = self._cuts(code_points, offsets)
        starts = split_points[:-1]
        lengths = np.diff(split_points)
        is_short = lengths <= _MAX_SWEEP_WORD_LENGTH
        self._merge_in_sweeps(symbols, keep_mask, starts[is_short], lengths[is_short])
        for start, stop in zip(starts[~is_short], split_points[1:][~is_short]):
            self._merge_by_heap(symbols[start:stop], keep_mask[start:stop])
        return self._fall_back_on_bytes(
            symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        )

    def _cuts(self, code_points: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return split points at word boundaries and between characters not adjacent in any piece.

        No merge can cross these points. This also breaks text without spaces, such as Chinese or
        base64, into short segments.
        """
        pairs = code_points[:-1].astype(np.int64) << 32 | code_points[1:]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~np.asarray(pc.is_in(pairs, self._neighbours))
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merges[indices], _NO_MERGE)

    def _merge_in_sweeps(
        self,
        result: np.ndarray,
        keep_mask: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        source_indices = concat_ranges(starts, lengths)
        symbols = result[source_indices]
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                merges & ~_LOW_32_MASK | np.arange(len(merges)), offsets[:-1]
            )
            has_merge = best < _NO_MERGE
            active = np.repeat(has_merge, lengths)
            result[source_indices[~active]], keep_mask[source_indices[~active]] = (
                symbols[~active],
                True,
            )

            pos = best[has_merge] & _LOW_32_MASK
            symbols[pos], active[pos + 1] = merges[pos] & _LOW_32_MASK, False
            source_indices = source_indices[active]
            symbols = symbols[active]
            merges = merges[active]
            lengths = lengths[has_merge] - 1
            pos += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            merges[pos - 1] = self._merge_of(symbols[pos - 1], symbols[pos])
            merges[pos] = self._merge_of(
                symbols[pos], symbols.take(pos + 1, mode="clip")
            )

    def _merge_by_heap(self, word: np.ndarray, keep_mask: np.ndarray) -> None:
        end = len(word)
        merges = [*self._merge_of(word[:-1], word[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [
            merge & ~_LOW_32_MASK | pos
            for pos, merge in enumerate(merges)
            if merge < _NO_MERGE
        ]
        heapq.heapify(heap)
        keep_mask[:] = True
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if merges[pos] >> 32 != rank:
                continue
            right = next_pos[pos]
            word[pos], keep_mask[right] = merges[pos] & _LOW_32_MASK, False
            merges[pos] = merges[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    merges[left] = int(self._merge_of(word[left], word[next_pos[left]]))
                    if merges[left] < _NO_MERGE:
                        heapq.heappush(heap, merges[left] & ~_LOW_32_MASK | left)

    def _fall_back_on_bytes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        oov_code_points = ~symbols[symbols < 0]
        sizes = np.ones(len(symbols), np.int64)
        sizes[symbols < 0] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        utf8_bytes = (
            oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(symbols, sizes)
        ids[ids < 0] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths_to_offsets(sizes)[offsets]


class PieceDecoder:
    """Decodes piece ids into texts."""

    def __init__(self, model: PieceModel):
        def to_surface_form(piece: str, piece_type: int, is_first: bool) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            text = piece.removeprefix(" ") if is_first and model.adds_space else piece
            return (
                {CONTROL: "", UNKNOWN: model.unknown_text}
                .get(piece_type, text)
                .encode()
            )

        # Lookup table layout: mid-text forms, start-of-text forms, then U+FFFD for invalid bytes.
        entries = list(zip(model.pieces, model.types))
        surfaces = [
            to_surface_form(*entry, is_first)
            for is_first in (False, True)
            for entry in entries
        ]
        self._surfaces = pa.array([*surfaces, "\ufffd".encode()])
        self._types = np.array(model.types, np.uint8)
        self._unknown = model.types.index(UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list, treating null lists as empty and null or out-of-range ids as unknown."""
        vocab_size = len(self._types)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(id_lists).fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        types = self._types[ids]
        invalid_positions = self._invalid_bytes(
            ids, np.flatnonzero(types == BYTE), offsets
        )

        visible_positions = np.append(np.flatnonzero(types != CONTROL), len(ids))
        first_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        ids[invalid_positions] = 2 * vocab_size
        data, piece_offsets = to_utf8(self._surfaces.take(ids))
        return from_utf8(data, piece_offsets[offsets])

    def _invalid_bytes(
        self, ids: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the positions of byte pieces that are invalid UTF-8 within their run of bytes."""
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, offsets)
        )
        values = np.frombuffer(
            to_utf8(self._surfaces.take(ids[positions]))[0], np.uint8
        )
        runs = np.insert(values, run_starts, ord(" "))
        sanitized = (
            runs.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return np.insert(positions, run_starts, 0)[
            np.frombuffer(sanitized, np.uint8) != runs
        ]
