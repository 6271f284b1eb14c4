"""A backtracking SentencePiece BPE encoder and the matching decoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
running BPE on the pair's concatenated text yields the same two pieces. The encoder therefore scans left to right,
tries the longest piece first, and backtracks when no compatible piece remains.
"""

import hashlib
import math
import os
import re
import string
import struct
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, filterfalse, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import (
    bounded_slices,
    decoded,
    apply_batch_text_udf,
    with_struct_fields,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
REMEMBERED_CHARACTERS = 5_000_000
LONGEST_IN_STEP = 100
REMEMBERED_PAIRS = 4_000_037
TOKENIZED = "struct<token_ids: array<int>, n_tokens: bigint, ids_sha256: string, decoded_text: string>"


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a BPE model with byte fallback and no input normalisation."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model file, by default ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ids, surfaces = {}, []
        for piece_id in range(processor.vocab_size()):
            if processor.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                ids[piece := processor.id_to_piece(piece_id)] = piece_id
                surfaces.append(piece.replace(SPACE, " ").encode())

        probe = " \N{LATIN SMALL LIGATURE FI}  A\t"
        if processor.normalize(probe) != _escape_spaces(probe) or not all(
            map(processor.is_byte, byte_ids)
        ):
            raise ValueError(f"{path} normalises its input or has no byte fallback")
        if any(SPACE in piece.lstrip(SPACE) for piece in ids) or not ids.keys() >= set(
            "".join(ids)
        ):
            raise ValueError(
                f"{path} has pieces that span several words or hold unknown characters"
            )
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        return cls(
            ids, scores, surfaces, byte_ids, processor.bos_id(), processor.eos_id()
        )


def _escape_spaces(text: str) -> str:
    return text and SPACE + text.replace(" ", SPACE)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_word_pattern(multi_char_pieces: list[str]) -> re.Pattern:
    """Build a pre-tokenization regex whose words can be encoded independently, because no piece spans a boundary.

    Boundaries fall before spaces, around characters that appear in no multi-character piece, and between two character
    classes: those connected to letters through shared pieces, and all others, such as punctuation.
    """
    char_sets = {frozenset(piece) - {SPACE} for piece in multi_char_pieces}
    word_chars = set(string.ascii_letters)
    prev_size = 0
    while prev_size < (prev_size := len(word_chars)):
        word_chars.update(
            *[char_set for char_set in char_sets if not word_chars.isdisjoint(char_set)]
        )
    char_classes = (
        re.escape("".join(sorted(chars)))
        for chars in (word_chars, set().union(*char_sets) - word_chars)
    )
    alternatives = "".join(f"{SPACE}*+[{chars}]+|" for chars in char_classes if chars)
    return re.compile(f"{alternatives}{SPACE}+|.", re.DOTALL)


class Encoder:
    """Per-task BPE encoder with bounded caches of recent words and piece pairs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._no_piece = len(model.surfaces)
        self._pieces = {
            self._no_piece: "",
            **{piece_id: piece for piece, piece_id in model.ids.items()},
        }
        self._lengths, self._next_shorter = np.zeros(self._no_piece + 1, int), np.full(
            self._no_piece + 1, -1
        )
        self._matcher = ahocorasick.Automaton()
        self._of_character = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece, piece_id in model.ids.items():
            self._lengths[piece_id] = len(piece)
            if len(piece) == 1:
                self._of_character[ord(piece)] = piece_id
            else:
                self._matcher.add_word(piece, piece_id)
                prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
                self._next_shorter[piece_id] = model.ids[
                    next(filter(model.ids.__contains__, prefixes))
                ]
        self._matcher.make_automaton()
        self._words = _build_word_pattern(
            [piece for piece in model.ids if len(piece) > 1]
        ).findall
        self._packed_words, self._n_characters = {}, 0
        self._checked_pairs = np.full(REMEMBERED_PAIRS, -1)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text, including the BOS and EOS ids."""
        word_lists = pa.array(
            [self._words(_escape_spaces(text)) for text in texts],
            pa.list_(pa.large_string()),
        )
        words = word_lists.values.dictionary_encode()
        packed = pa.array(
            self._pack_words(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        separator = pa.scalar(b"", pa.large_binary())
        bodies = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, packed.take(words.indices)),
            separator,
        )
        bos = _pack_ids([self._model.begin_id])
        eos = _pack_ids([self._model.end_id])
        return [np.frombuffer(bos + body + eos, "<i4") for body in bodies.to_pylist()]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def _pack_words(self, distinct_words: list[str]) -> list[bytes]:
        if self._n_characters > REMEMBERED_CHARACTERS:
            self._packed_words, self._n_characters = {}, 0
        uncached = list(filterfalse(self._packed_words.__contains__, distinct_words))
        batchable = [word for word in uncached if 1 < len(word) <= LONGEST_IN_STEP]
        self._packed_words.update(zip(batchable, self._backtrack(batchable)))
        self._packed_words.update(
            (word, self._backtrack_alone(word))
            for word in uncached
            if len(word) > LONGEST_IN_STEP
        )
        self._packed_words.update(
            (word, self._pack_character(word)) for word in uncached if len(word) == 1
        )
        self._n_characters += sum(map(len, uncached))
        return list(map(self._packed_words.__getitem__, distinct_words))

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` yields the same pieces, merging by best score, then leftmost."""
        get_score = self._model.scores.get
        symbols = list(left + right)
        merge_scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        while (best_score := max(merge_scores, default=-math.inf)) > -math.inf:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            for neighbour in range(
                max(index - 1, 0), min(index + 1, len(merge_scores))
            ):
                merge_scores[neighbour] = get_score(
                    symbols[neighbour] + symbols[neighbour + 1], -math.inf
                )
        return symbols == ([left, right] if left else [right])

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the compatible piece pairs, using a direct-mapped cache.

        Each entry stores the pair key with the result in the lowest bit, and is evicted on collision.
        """
        keys = left << 32 | right
        entries = self._checked_pairs[keys % REMEMBERED_PAIRS]
        new_keys, inverse = np.unique(
            keys[is_miss := entries >> 1 != keys], return_inverse=True
        )
        sides = (
            map(self._pieces.get, side.tolist())
            for side in np.divmod(new_keys, 1 << 32)
        )
        new_entries = new_keys << 1 | np.fromiter(
            map(self._survive_merging, *sides), bool
        )
        self._checked_pairs[new_keys % REMEMBERED_PAIRS], entries[is_miss] = (
            new_entries,
            new_entries[inverse],
        )
        return entries & 1 == 1

    def _longest_matches(self, text: str) -> np.ndarray:
        """Return the id of the longest piece starting at each position, or -1 if there is none."""
        longest = self._of_character[
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        ].astype(int)
        end_indices, pieces = (
            np.fromiter(chain.from_iterable(self._matcher.iter(text)), int)
            .reshape(-1, 2)
            .T
        )
        np.maximum.at(
            longest,
            end_indices + 1 - self._lengths[pieces],
            self._lengths[pieces] << 32 | pieces,
        )
        return longest.astype(np.int32)

    def _backtrack(self, words: list[str]) -> list[bytes]:
        """Encode a batch of words with vectorized backtracking and return the packed ids of each.

        Only one compatible sequence can reach a given position, so a failed position is never retried.
        """
        text = " ".join([*words, ""])
        sizes = np.fromiter(map(len, words), int) + 1
        starts = np.cumsum(sizes) - sizes
        candidates = self._longest_matches(text)
        prev_piece = np.full(len(text), self._no_piece)
        failed = np.zeros(len(text) // 8 + 1, np.uint8)
        positions = starts
        while len(positions):
            piece = candidates[positions]
            end = positions + self._lengths[piece]
            is_valid = (failed[end >> 3] >> (end & 7) & 1 == 0) & self._compatible(
                prev_piece[positions], piece
            )
            prev_piece[advanced := end[is_valid]] = piece[is_valid]
            next_positions = [advanced[candidates[advanced] >= 0]]
            rejected = positions[~is_valid]
            while len(rejected):
                candidates[rejected] = shorter = self._next_shorter[
                    candidates[rejected]
                ]
                next_positions.append(rejected[shorter >= 0])
                exhausted = rejected[shorter < 0]
                np.bitwise_or.at(
                    failed, exhausted >> 3, (1 << (exhausted & 7)).astype(np.uint8)
                )
                rejected = exhausted - self._lengths[prev_piece[exhausted]]
                prev_piece[exhausted] = self._no_piece
            positions = np.concatenate(next_positions)
        ends = np.flatnonzero(prev_piece != self._no_piece)
        packed = prev_piece[ends].astype("<i4").tobytes()
        offsets = (4 * np.searchsorted(ends, starts)).tolist()
        return [packed[start:stop] for start, stop in pairwise([*offsets, None])]

    def _backtrack_alone(self, word: str) -> bytes:
        """Scalar version of ``_backtrack`` for a long word, which would otherwise be a straggler in the batch."""
        longest = self._longest_matches(word).tolist()
        next_shorter = self._next_shorter.item
        get_length = self._lengths.item
        is_compatible = cache(
            lambda left, right: self._survive_merging(
                self._pieces[left], self._pieces[right]
            )
        )
        pieces = [self._no_piece]
        failed = bytearray(len(word) // 8 + 1)
        position = 0
        piece = longest[0]
        while True:
            end = position + get_length(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == len(word):
                    return _pack_ids(pieces[1:])
                position, piece = end, longest[end]
                continue
            while next_shorter(piece) < 0:
                failed[position >> 3] |= 1 << (position & 7)
                position -= get_length(piece := pieces.pop())
            piece = next_shorter(piece)

    def _pack_character(self, character: str) -> bytes:
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        return _pack_ids(
            [ids[character]]
            if character in ids
            else [byte_ids[byte] for byte in character.encode()]
        )


class Decoder:
    """Per-task decoder from token ids to text."""

    def __init__(self, model: PieceModel):
        self._surfaces = np.array(model.surfaces, dtype=object)
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._word_starts = {
            piece_id for piece, piece_id in model.ids.items() if piece.startswith(SPACE)
        }

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, stripping the leading space added during encoding.

        Control ids produce no output, but terminate any incomplete UTF-8 sequence.
        """
        is_control = self._is_control[ids]
        text = "".join(
            self._decode_run(run) for run in np.split(ids, np.flatnonzero(is_control))
        )
        return (
            text[1:] if text and ids[is_control.argmin()] in self._word_starts else text
        )

    def _decode_run(self, ids: np.ndarray) -> str:
        """Decode a run of ids, replacing each invalid UTF-8 byte with U+FFFD."""
        data = b"".join(self._surfaces[ids].tolist())
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub(
                r"[\udc80-\udcff]",
                "\N{REPLACEMENT CHARACTER}",
                data.decode(errors="surrogateescape"),
            )


def tokenize(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode every ``text`` and decode it again, without a shuffle.

    Adds ``token_ids`` (including BOS and EOS), ``n_tokens``, ``ids_sha256`` (a checksum of the ids as little-endian
    32-bit integers) and ``decoded_text``. The decoded text differs from the input only where the input contains U+2581,
    which decodes to a space, or invalid UTF-8.

    A null or empty text yields only the BOS and EOS ids, and long texts are not truncated. Merges with equal scores are
    applied leftmost first. Each input row produces one output row. Other columns are preserved, but existing columns
    with the new names are overwritten.
    """

    def init_task() -> Callable[[list[bytes]], list[tuple]]:
        encoder, decoder = Encoder(model), Decoder(model)

        def tokenize_batch(texts: list[bytes]) -> list[tuple]:
            encoded = encoder.encode_all(list(map(decoded, texts)))
            return [
                (ids, len(ids), hashlib.sha256(ids).hexdigest(), decoder.decode(ids))
                for ids in encoded
            ]

        return tokenize_batch

    return with_struct_fields(
        documents, apply_batch_text_udf(init_task, "text", TOKENIZED)
    )


def detokenize(token_ids: str | Column, model: PieceModel) -> Column:
    """Decode an array column of token ids to text. Null ids are skipped, and a null array yields an empty string."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            for row_slice in bounded_slices(pc.list_value_length(batch)):
                yield pa.array(
                    [
                        decoder.decode(np.asarray(ids.values))
                        for ids in batch[row_slice]
                    ],
                    pa.string(),
                )

    return F.arrow_udf(decode_batches, "string")(
        F.array_compact(F.coalesce(token_ids, F.array()))
    )
