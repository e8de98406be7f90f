"""Vectorized SentencePiece encoding and decoding of Arrow arrays."""

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loanloom.llm.batches import (
    from_byte_buffer,
    expand_ranges,
    sizes_to_offsets,
    to_byte_buffer,
    utf8_start_mask,
)
from loanloom.llm.piece_merges import MergeScores
from loanloom.llm.piece_search import NO_PIECE, PieceAutomaton, Viterbi

_PieceType = ModelProto.SentencePiece
# Model files represent a space with this character. We use a plain space, which takes one byte.
_SPACE_MARK = "▁"
# A unigram model scores a user-defined piece with this reward for each byte after its first.
_USER_DEFINED_REWARD = 0.1
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def parse_model(model_bytes: bytes) -> ModelProto:
    """Parse a model file, rejecting rare features that would silently change the token ids."""
    model = ModelProto.FromString(model_bytes)
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if any(piece.type == _PieceType.UNUSED for piece in model.pieces):
        raise ValueError("models with unused pieces are not supported")
    has_denormalizer = bool(model.denormalizer_spec.precompiled_charsmap)
    if model.trainer_spec.treat_whitespace_as_suffix or has_denormalizer:
        raise ValueError(
            "models with trailing space marks or a denormalizer are not supported"
        )
    return model


class PieceEncoder:
    """Encodes texts as token ids, using the ``sentencepiece`` library only for normalization."""

    def __init__(self, model_bytes: bytes) -> None:
        model = parse_model(model_bytes)
        self._normalize = SentencePieceProcessor(model_proto=model_bytes).normalize
        self._unknown = model.trainer_spec.unk_id
        self._byte_ids = (
            np.zeros(256, np.int32) if model.trainer_spec.byte_fallback else None
        )
        scores = [piece.score for piece in model.pieces]
        ids = {}
        user_defined_ids = {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == _PieceType.NORMAL:
                ids[piece.piece.replace(_SPACE_MARK, " ")] = piece_id
            elif piece.type == _PieceType.USER_DEFINED:
                user_defined_ids[piece.piece.replace(_SPACE_MARK, " ")] = piece_id
                scores[piece_id] = _USER_DEFINED_REWARD * (
                    len(piece.piece.encode()) - 1
                )
            elif piece.type == _PieceType.BYTE:
                self._byte_ids[_parse_byte_piece(piece.piece)] = piece_id

        automaton = PieceAutomaton(ids | user_defined_ids, self._unknown)
        if model.trainer_spec.model_type == TrainerSpec.BPE:
            priorities = {text: scores[piece_id] for text, piece_id in ids.items()}
            self._viterbi = Viterbi(
                automaton, MergeScores(ids, priorities), ceiling=0.0
            )
            self._unmergeable = _compile_longest_match(list(user_defined_ids))
        else:
            scores[self._unknown] = (
                min(scores[piece] for piece in ids.values()) - _UNKNOWN_PENALTY
            )
            self._viterbi = Viterbi(
                automaton, lambda _, piece: scores[piece], ceiling=math.inf
            )
            self._unmergeable = None

        # It is safe to split at a character boundary whose byte pair occurs in no piece.
        self._separable = np.tile(utf8_start_mask(np.arange(256)), 256)
        for text in map(str.encode, ids | user_defined_ids):
            for left, right in zip(text, text[1:]):
                self._separable[left << 8 | right] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null.

        Every path passes through the positions that no piece spans, so texts are split there into
        runs (mostly single words) and each distinct run is searched once. BPE matches user-defined
        pieces first, from left to right, so each of those forms its own run.
        """
        normalized = [
            self._normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_byte_buffer(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        if self._unmergeable:
            _mark_match_boundaries(self._unmergeable, data, offsets, is_boundary)
        run_offsets = np.flatnonzero(is_boundary)

        runs = from_byte_buffer(data, run_offsets).dictionary_encode()
        ids_by_run = self._encode_runs(runs.dictionary).take(runs.indices)
        ids = ids_by_run.values.to_numpy()
        id_offsets = ids_by_run.offsets.to_numpy()[
            np.searchsorted(run_offsets, offsets)
        ]
        if self._byte_ids is not None:
            return pa.ListArray.from_arrays(id_offsets, ids)
        # Collapse consecutive unknown characters into a single id.
        is_repeat = np.zeros(len(ids) + 1, bool)
        is_repeat[1:-1] = (ids[1:] == self._unknown) & (ids[:-1] == self._unknown)
        is_repeat[id_offsets] = False
        return _to_filtered_lists(ids, ~is_repeat[:-1], id_offsets)

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(runs)
        is_char_start = utf8_start_mask(data)
        char_offsets = sizes_to_offsets(is_char_start)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ids_by_char = self._viterbi.best_paths(code_points, char_offsets[offsets])

        ids_by_byte = ids_by_char[char_offsets[1:] - 1]
        ids = np.where(is_char_start, ids_by_byte, NO_PIECE)
        if self._byte_ids is not None:
            fallback_positions = np.flatnonzero(ids_by_byte == self._unknown)
            ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        return _to_filtered_lists(ids, ids != NO_PIECE, offsets)


class PieceDecoder:
    """Decodes token ids into texts."""

    def __init__(self, model_bytes: bytes) -> None:
        model = parse_model(model_bytes)
        normalizer = model.normalizer_spec
        dummy_prefix = (
            " "
            if normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
            else ""
        )
        self._unknown = model.trainer_spec.unk_id
        self._is_visible = np.array(
            [piece.type != _PieceType.CONTROL for piece in model.pieces]
        )
        if normalizer.remove_extra_whitespaces:
            self._is_visible &= [piece.piece != _SPACE_MARK for piece in model.pieces]

        def get_surface(piece: _PieceType, prefix: str) -> bytes:
            if piece.type in (_PieceType.NORMAL, _PieceType.USER_DEFINED):
                return (
                    piece.piece.replace(_SPACE_MARK, " ").removeprefix(prefix).encode()
                )
            if piece.type == _PieceType.BYTE:
                return bytes([_parse_byte_piece(piece.piece)])
            return (
                model.trainer_spec.unk_surface.encode()
                if piece.type == _PieceType.UNKNOWN
                else b""
            )

        # The mid-text surface forms of all pieces, followed by their start-of-text forms.
        surfaces = [
            get_surface(piece, prefix)
            for prefix in ("", dummy_prefix)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the text for each list of ids. A null list decodes to an empty string."""
        vocab_size = len(self._is_visible)
        id_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        visible_positions = np.flatnonzero(np.append(self._is_visible[ids], True))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, id_offsets[:-1])
        ]
        _, leading_positions = expand_ranges(
            id_offsets[:-1], np.minimum(first_visible + 1, id_offsets[1:])
        )
        ids[leading_positions] += vocab_size

        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = from_byte_buffer(data, offsets[id_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_UNDECODED_BYTE.sub("�", text) for text in escaped], pa.string()
            )


def _compile_longest_match(pieces: list[str]) -> re.Pattern[bytes] | None:
    longest_first = sorted(map(str.encode, pieces), key=len, reverse=True)
    return re.compile(b"|".join(map(re.escape, longest_first))) if pieces else None


def _mark_match_boundaries(
    pattern: re.Pattern[bytes],
    data: np.ndarray,
    offsets: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Mark a boundary at both ends of each match within a text, and clear any inside it."""
    for bounds in pairwise(offsets.tolist()):
        for match in pattern.finditer(data, *bounds):
            start, stop = match.span()
            is_boundary[start:stop] = False
            is_boundary[start] = is_boundary[stop] = True


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _to_filtered_lists(
    values: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(mask)[offsets].astype(np.int32), values[mask]
    )
