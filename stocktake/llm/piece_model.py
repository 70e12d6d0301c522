"""Parse a SentencePiece model file and convert it to a `tokenizers` pipeline."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"


class Kind(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    """Supported segmentation algorithms, with values matching the SentencePiece protobuf enum."""

    UNIGRAM = 1
    BPE = 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: Kind


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for shift in range(0, 70, 7):
        (byte,) = stream.read(1)
        value |= (byte & 127) << shift
        if byte < 128:
            break
    return value


def _parse_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        elif wire_type in (1, 2, 5):
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
        else:
            raise ValueError("Not a SentencePiece model")
    return fields


def _merge_message_fields(*messages: bytes) -> dict[int, int | bytes]:
    """Merge partial protobuf messages, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(messages)).items()
    }


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse the protobuf. Raises ValueError if the model cannot be converted exactly."""
        fields = _parse_fields(serialized)
        trainer_spec = _merge_message_fields(*fields[2])
        normalizer_spec = _merge_message_fields(*fields[3])
        pieces = [
            Piece(
                entry[1].decode(),
                *struct.unpack("<f", entry.get(2, bytes(4))),
                Kind(entry.get(3, 1)),
            )
            for entry in map(_merge_message_fields, fields[1])
        ]
        if not pieces:
            raise ValueError("Not a SentencePiece model")
        if trainer_spec.get(24) or any(
            piece.kind in (Kind.USER_DEFINED, Kind.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "Trailing markers, user-defined and unused pieces are not supported"
            )
        return cls(
            pieces=pieces,
            algorithm=Algorithm(trainer_spec.get(3, 1)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            charsmap=normalizer_spec.get(2, b""),
            dummy_prefix=bool(normalizer_spec.get(3, True)),
            squeeze_spaces=bool(normalizer_spec.get(4, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether encoding each word separately gives the same pieces as encoding the full text."""
        spans_words = any(MARKER in piece.text.lstrip(MARKER) for piece in self.pieces)
        return self.dummy_prefix and not (
            spans_words or self.charsmap or self.squeeze_spaces
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with matching normaliser, space marker, algorithm and byte fallback."""
        tokenizer = Tokenizer(self._segmenter())
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(MARKER, "never", split=False)
        tokenizer.decoder = decoders.Sequence(list(self._decoders()))
        return tokenizer

    def _spellings(self) -> list[str]:
        """Return the token strings, prefixing special tokens with a space.

        Normalised text contains no literal spaces, so input can never match a special token.
        """
        special_kinds = (Kind.UNKNOWN, Kind.CONTROL)
        return [
            f" {text}" if kind in special_kinds else text
            for text, _, kind in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(Kind.UNKNOWN)

    def _segmenter(self) -> models.Model:
        tokens = self._spellings()
        normal_scores = {
            text: score for text, score, kind in self.pieces if kind == Kind.NORMAL
        }
        if self.algorithm == Algorithm.UNIGRAM:
            # Penalise non-normal pieces so that a literal "<0x41>" is not encoded as a byte piece.
            penalty = 10 * (min(normal_scores.values(), default=0) - 10)
            vocabulary = [
                (token, normal_scores.get(token, penalty)) for token in tokens
            ]
            return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)
        # In a BPE model, a piece's score is the priority of the merges that produce it.
        merges = [
            (text[:split], text[split:])
            for text in sorted(
                normal_scores, key=lambda text: (-normal_scores[text], -len(text))
            )
            for split in reversed(range(1, len(text)))
            if text[:split] in normal_scores and text[split:] in normal_scores
        ]
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            cache_capacity=0,
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.charsmap:
            yield normalizers.Precompiled(self.charsmap)
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(r"\A +| +\z| +(?= )"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(MARKER)

    def _decoders(self) -> Iterator[decoders.Decoder]:
        yield decoders.ByteFallback()
        yield decoders.Fuse()
        if self.dummy_prefix:
            yield decoders.Strip(MARKER, left=1)
        yield decoders.Replace(
            self._spellings()[self._unknown_id()], self.unknown_surface
        )
        yield decoders.Replace(MARKER, " ")
