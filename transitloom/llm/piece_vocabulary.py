"""Load a SentencePiece vocabulary and expose it as a lookup table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
# Sample text that every SentencePiece normalization rule would modify.
_NORMALIZATION_PROBE = "ﬁ  Ａ\té"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary with the whitespace marker replaced by plain spaces.

    Attributes:
        spellings: Decoded bytes for each piece ID.
        pieces: Mapping from each regular piece to its ID and score.
        first_byte_id: First byte-fallback ID. Out-of-vocabulary characters are encoded byte by byte.
        by_merges: True for a BPE model, where scores are merge priorities. False for a unigram model, where
            scores are log probabilities.
    """

    spellings: Sequence[bytes]
    pieces: Mapping[str, tuple[int, float]]
    first_byte_id: int
    by_merges: bool

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a model, which must use byte fallback, prepend a space and apply no other normalization."""
        model = SentencePieceProcessor(model_file=model_path)
        first_byte_id = model.piece_to_id("<0x00>")
        piece_bytes, pieces = [], {}
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                piece_bytes.append(bytes([piece_id - first_byte_id]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes.append(b"")
            else:
                piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
                piece_bytes.append(piece.encode())
                pieces[piece] = (piece_id, model.get_score(piece_id))
        decoded_probe = b"".join(
            piece_bytes[piece_id] for piece_id in model.encode(_NORMALIZATION_PROBE)
        )
        if (
            not model.is_byte(first_byte_id)
            or decoded_probe != f" {_NORMALIZATION_PROBE}".encode()
        ):
            raise ValueError(
                f"{model_path} is not lossless: it normalises text or has no byte fallback."
            )
        return cls(
            piece_bytes,
            pieces,
            first_byte_id,
            all(score.is_integer() for _, score in pieces.values()),
        )

    def table(self) -> pa.Table:
        """Return the vocabulary as an Arrow table of `piece`, `id`, `score` and `right_length`.

        `right_length` is the length of the right-hand part of the merge that forms the piece, or 0 if there is none.
        """
        rows = [
            (piece, *entry, self._right_length(piece))
            for piece, entry in self.pieces.items()
        ]
        schema = pa.schema(
            {
                "piece": pa.string(),
                "id": pa.int32(),
                "score": pa.float64(),
                "right_length": pa.int32(),
            }
        )
        return pa.table(list(zip(*rows)), schema=schema)

    def inner_byte_pairs(self) -> np.ndarray:
        """Return a mask of the byte pairs that can occur within a piece or character, indexed by 16-bit value."""
        mask = np.zeros((256, 256), bool)
        mask[:, 0x80:0xC0] = True
        for first, second in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            mask[first, second] = True
        return mask.reshape(-1)

    def _right_length(self, piece: str) -> int:
        parts = list(piece)
        while self.by_merges and len(parts) > 2:
            merges = [
                (-self.pieces[a + b][1], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in self.pieces
            ]
            if not merges:
                break
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return len(parts[1]) if len(parts) == 2 else 0
