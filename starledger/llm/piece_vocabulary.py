"""Load a SentencePiece vocabulary. The library is only used to read the model, not to encode."""

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Text a normaliser would change: compatibility forms, a control character and repeated spaces.
_NORMALIZATION_TEST_TEXT = "  Ａ\ufb01 \t\u00a0e\u0301  "
_CROSS_BOUNDARY_PATTERN = re.compile(f"[^{SPACE}\n][{SPACE}\n]")


@dataclass(frozen=True, eq=False)
class PieceVocabulary:
    """The vocabulary of a SentencePiece model with identity normalisation and byte fallback."""

    # Text and score of each normal piece by token id, with the space marker replaced by a space.
    pieces: dict[int, str]
    scores: dict[int, float]
    # Token id of each of the 256 byte values.
    byte_ids: list[int]
    # Surface form (decoded bytes) of each token id.
    surfaces: list[bytes]
    # Dummy prefix prepended to every non-empty text: a space or the empty string.
    prefix: str

    @property
    def is_ranked(self) -> bool:
        """Whether the scores are BPE merge ranks rather than log-probabilities."""
        return all(score.is_integer() for score in self.scores.values())

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Replace space markers with spaces and prepend the dummy prefix to non-empty texts."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        prefixed = pc.binary_replace_slice(texts, 0, 0, self.prefix)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)


def read_vocabulary(model: bytes) -> PieceVocabulary:
    """Parse a serialised SentencePiece model. Raise ``ValueError`` if it is unsupported."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces, byte_ids, surfaces = {}, {}, []
    for token_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            byte_ids[int(piece[1:-1], 16)] = token_id
            surfaces.append(bytes([int(piece[1:-1], 16)]))
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        elif processor.is_unused(token_id) or _CROSS_BOUNDARY_PATTERN.search(piece):
            raise ValueError(f"the piece {piece!r} is unused or spans two words")
        else:
            pieces[token_id] = piece.replace(SPACE, " ")
            surfaces.append(pieces[token_id].encode())
    normalised = processor.normalize(_NORMALIZATION_TEST_TEXT).replace(SPACE, " ")
    if len(byte_ids) != 256 or not normalised.endswith(_NORMALIZATION_TEST_TEXT):
        raise ValueError(
            "the model must have byte fallback and must not normalise its text"
        )
    return PieceVocabulary(
        pieces,
        {token_id: processor.get_score(token_id) for token_id in pieces},
        [byte_ids[byte] for byte in range(256)],
        surfaces,
        normalised.removesuffix(_NORMALIZATION_TEST_TEXT),
    )
