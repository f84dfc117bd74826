"""A fixed public piece vocabulary, read from a SentencePiece model file."""

from __future__ import annotations

import os
from dataclasses import dataclass

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # the vocabulary's mark for a space


@dataclass(frozen=True)
class PieceVocabulary:
    """Ordinary pieces with ids and scores, the byte pieces, and every piece's text."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    texts: list[str]

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))


def vocabulary_path(path: str | None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_pieces(path: str | None = None) -> PieceVocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_path(path))
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(len(texts))]
    ids = {t: i for i, t in enumerate(texts) if not special[i]}
    return PieceVocabulary(ids, {t: model.get_score(i) for t, i in ids.items()},
                           [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], texts)
