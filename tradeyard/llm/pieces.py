"""SentencePiece encoding and decoding for BPE vocabularies (Kudo and Richardson, 2018).

BPE merges run once per distinct word in a batch, using a priority queue of adjacent symbol pairs
ordered by score. The sentencepiece library provides the model's character normalisation and
verifies the result for every text: a mismatch fails the job. No shuffle is required.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from tradeyard.errors import DataQualityError, InvalidRequest
from tradeyard.functions.names import column
from tradeyard.llm.batches import map_slices, broadcast_model
from tradeyard.llm.columns import sanitize_text, expand_struct
from tradeyard.llm.merges import MergeTable, merge_symbols
from tradeyard.llm.piece_model import PieceType, PieceModel
from tradeyard.runtime import filesystem

DEFAULT_MODEL = "piece_bpe_32k.model"
VERIFY_INTERVAL = 1

_MAX_MODEL_BYTES = 64 << 20
_SPACE_MARKER = "▁"
_MAX_SHORT_WORD_LENGTH = 32

# During decoding, surrogates represent raw bytes; one extra surrogate marks control pieces.
_CONTROL_PLACEHOLDER = "\ud800"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any filesystem, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InvalidRequest("give the path of a model, or set TOKENIZER_DIR")
        path = "file:" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
    return PieceModel(filesystem.read_bytes(spark, path, _MAX_MODEL_BYTES))


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_bos: bool = False,
    add_eos: bool = True,
    check_every: int = VERIFY_INTERVAL,
    text: str = "text",
) -> DataFrame:
    """Add an ``ids`` column containing the token ids of each text.

    A null or empty text yields only the requested BOS and EOS ids. By default, every result is
    verified against the sentencepiece library; for speed, set ``check_every`` to verify only every
    n-th text.

    Texts are never truncated, empty input produces empty output, and existing columns with the same
    names as output columns are overwritten. When pairs tie on score, the leftmost merges first, so
    encoding is deterministic.
    """
    broadcast_encoder = broadcast_model(
        docs.sparkSession, Encoder(model, add_bos, add_eos, check_every)
    )
    ids = map_slices(
        lambda texts: [broadcast_encoder.value(texts)],
        "ids array<int>",
        sanitize_text(text),
    )
    return expand_struct(docs, ids)


def decode_ids(
    df: DataFrame,
    model: PieceModel,
    *,
    check_every: int = VERIFY_INTERVAL,
    ids: str = "ids",
) -> DataFrame:
    """Add a ``decoded`` column with the text of each id list, verified as in ``encode_texts``.

    A null list decodes to an empty string. Control ids and null elements produce no output, invalid
    UTF-8 bytes decode to U+FFFD, and an out-of-vocabulary id fails the job.
    """
    broadcast_decoder = broadcast_model(df.sparkSession, Decoder(model, check_every))
    id_lists = coalesce(column(ids).cast("array<int>"), array().cast("array<int>"))
    return expand_struct(
        df,
        map_slices(
            lambda batch: [broadcast_decoder.value(batch)], "decoded string", id_lists
        ),
    )


def encode_and_decode(
    docs: DataFrame,
    model: PieceModel,
    *,
    check_every: int = VERIFY_INTERVAL,
    text: str = "text",
) -> DataFrame:
    """Add ``ids`` (with EOS) and ``decoded``, using one Python worker per task instead of two."""
    codec = Encoder(model, False, True, check_every), Decoder(model, check_every)
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        encoder, decoder = broadcast_codec.value
        ids = encoder(texts)
        return ids, decoder(ids)

    schema = "ids array<int>, decoded string"
    return expand_struct(docs, map_slices(round_trip, schema, sanitize_text(text)))


class Encoder:
    """Encodes an array of texts into an array of token id lists."""

    def __init__(
        self, model: PieceModel, add_bos: bool, add_eos: bool, check_every: int
    ) -> None:
        self._check = _SentencePieceVerifier(model, check_every)
        processor = self._check.library
        self._start = [processor.bos_id()] * add_bos
        self._end = [processor.eos_id()] * add_eos
        if -1 in self._start + self._end:
            raise InvalidRequest("the model has no such start or end id")

        vocab_by_type = {piece_type: {} for piece_type in PieceType}
        for piece_id, (piece, _, piece_type) in enumerate(model.pieces):
            vocab_by_type[piece_type][piece] = piece_id
        self._ids = vocab_by_type[PieceType.NORMAL]
        self._fixed = vocab_by_type[PieceType.USER_DEFINED]
        self._scores = {
            piece: model.pieces[piece_id][1] for piece, piece_id in self._ids.items()
        }
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(vocab_by_type[PieceType.BYTE].items())]
        )
        self._unknown = processor.unk_id()
        self._words = _build_pretokenizer_pattern(self._ids, self._fixed)
        self._pairs = MergeTable(self._ids, self._scores)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.to_pylist()
        processor = self._check.library
        pretokenized = [
            self._words.findall(processor.normalize(text)) for text in raw_texts
        ]
        words = pa.array(pretokenized, pa.list_(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        word_symbols = self._merged(dict_encoded.dictionary).take(dict_encoded.indices)

        offsets = word_symbols.offsets.take(words.offsets).to_numpy()
        ids, offsets = self._without_unknowns(
            word_symbols.flatten().to_numpy(), offsets
        )
        for special_ids, boundary in (
            (self._start, slice(-1)),
            (self._end, slice(1, None)),
        ):
            if special_ids:
                ids = np.insert(ids, offsets[boundary], special_ids)
                offsets = offsets + np.arange(len(offsets))
        id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        self._check(raw_texts, id_lists, self._library_ids)
        return id_lists

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        options = {"add_bos": bool(self._start), "add_eos": bool(self._end)}
        return self._check.library.encode_as_numpy(texts, num_threads=1, **options)

    def _merged(self, words: pa.Array) -> pa.ListArray:
        """Return each word's BPE symbols, merging short words in bulk and the rest individually."""
        is_user_defined = pc.is_in(
            words, pa.array(list(self._fixed), pa.string())
        ).to_numpy(False)
        is_short = (
            pc.utf8_length(words).to_numpy() <= _MAX_SHORT_WORD_LENGTH
        ) & ~is_user_defined
        short_indices = np.flatnonzero(is_short)
        other_indices = np.flatnonzero(~is_short)
        other_symbols = map(self._word_symbols, words.take(other_indices).to_pylist())
        index_chunks = [other_indices]
        symbol_chunks = [pa.array(other_symbols, pa.list_(pa.int32()))]
        for merged_indices, symbols in self._pairs.merge_words(
            words.take(short_indices)
        ):
            offsets = (
                np.arange(len(merged_indices) + 1, dtype=np.int32) * symbols.shape[1]
            )
            index_chunks.append(short_indices[merged_indices])
            symbol_chunks.append(pa.ListArray.from_arrays(offsets, symbols.ravel()))
        return pa.concat_arrays(symbol_chunks).take(
            np.argsort(np.concatenate(index_chunks))
        )

    def _word_symbols(self, word: str) -> list[int]:
        if word in self._fixed:
            return [self._fixed[word]]
        pieces = merge_symbols(word, self._scores)
        return [
            self._ids[piece] if piece in self._ids else ~ord(piece) for piece in pieces
        ]

    def _without_unknowns(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple:
        """Encode unknown characters with byte fallback if available, else as one UNK id per run."""
        is_unknown = symbols < 0
        repeats = np.ones(len(symbols), np.int64)
        if len(self._byte_ids):
            code_points = ~symbols[is_unknown]
            repeats[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, "right"
            )
            utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
            fallback_ids = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        else:
            repeats[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            repeats[offsets[offsets < len(symbols)]] = 1
            fallback_ids = self._unknown
        ids = np.repeat(symbols, repeats)
        ids[ids < 0] = fallback_ids
        return ids, np.append(0, np.cumsum(repeats))[offsets]


class Decoder:
    """Decodes an array of token id lists into an array of texts."""

    def __init__(self, model: PieceModel, check_every: int) -> None:
        self._check = _SentencePieceVerifier(model, check_every)
        self._squeeze_spaces = model.squeeze_spaces
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        self._trimmed = [
            strip_leading_space and piece.startswith(_SPACE_MARKER)
            for piece, _, _ in model.pieces
        ]
        surfaces = [
            _get_surface_form(piece, piece_type, model.unknown_surface)
            for piece, _, piece_type in model.pieces
        ]
        self._surfaces = np.array(surfaces, object)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        sequences = [row.values.drop_null().to_numpy() for row in id_lists]
        texts = pa.array([self._text(ids) for ids in sequences], pa.string())
        self._check(sequences, texts, self._library_texts)
        return texts

    def _library_texts(self, sequences: list[np.ndarray]) -> list[str]:
        return [
            self._check.library.decode(ids) if len(ids) else "" for ids in sequences
        ]

    def _text(self, ids: np.ndarray) -> str:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise DataQualityError("an id lies outside the vocabulary")
        surfaces = self._surfaces[ids].tolist()
        # Strip the leading space added during encoding from the first piece that produces output.
        for i, surface in enumerate(surfaces):
            if surface != _CONTROL_PLACEHOLDER:
                surfaces[i] = surface[1:] if self._trimmed[ids[i]] else surface
                if surfaces[i] or not self._squeeze_spaces:
                    break
        return "".join(
            map(_decode_escaped_bytes, "".join(surfaces).split(_CONTROL_PLACEHOLDER))
        )


class _SentencePieceVerifier:
    """Compares the results of a slice with those of the sentencepiece library."""

    def __init__(self, model: PieceModel, check_every: int) -> None:
        if check_every < 1:
            raise InvalidRequest("check_every must be positive")
        self.library = SentencePieceProcessor(model_proto=model.content)
        self._every = check_every

    def __call__(
        self, inputs: Sequence, results: pa.Array, reference_fn: Callable[[Any], Any]
    ) -> None:
        expected = pa.array(reference_fn(inputs[:: self._every]), results.type)
        if not results[:: self._every].equals(expected):
            raise DataQualityError(
                "a result differs from that of the sentencepiece library"
            )


def _build_pretokenizer_pattern(
    pieces: dict[str, int], user_defined: dict[str, int]
) -> re.Pattern:
    """Build a regex that splits where no merge can cross: user-defined pieces and, if safe, spaces."""
    user_defined_pattern = "|".join(
        map(re.escape, sorted(user_defined, key=len, reverse=True))
    )

    def exclude_user_defined(char_pattern: str) -> str:
        return (
            f"(?:(?!{user_defined_pattern}){char_pattern})"
            if user_defined
            else char_pattern
        )

    if _SPACE_MARKER in pieces and not any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    ):
        word_pattern = f"{exclude_user_defined(_SPACE_MARKER)}*+{exclude_user_defined(f'[^{_SPACE_MARKER}]')}+|{exclude_user_defined(_SPACE_MARKER)}+"
    else:
        word_pattern = f"{exclude_user_defined('.')}+"
    return re.compile(
        f"{user_defined_pattern}|{word_pattern}" if user_defined else word_pattern,
        re.DOTALL,
    )


def _get_surface_form(piece: str, piece_type: int, unknown_surface: str) -> str:
    if piece_type == PieceType.BYTE:
        return bytes([int(piece[1:-1], 16)]).decode(errors="surrogateescape")
    return {
        PieceType.CONTROL: _CONTROL_PLACEHOLDER,
        PieceType.UNKNOWN: unknown_surface,
    }.get(piece_type, piece.replace(_SPACE_MARKER, " "))


def _decode_escaped_bytes(text: str) -> str:
    raw = text.encode(errors="surrogateescape")
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
