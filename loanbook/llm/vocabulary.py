"""Pieces of an existing subword vocabulary with unigram scores."""

from __future__ import annotations

import math
import os

import sentencepiece

#: Begins the first piece of every word.
MARK = "▁"


def unigram_scores(folder: str, name: str = "piece_bpe_32k", space_runs: bool = False) -> dict[str, float]:
    """Natural logarithms of the probabilities of a vocabulary's pieces, byte pieces (``<0x41>``) included.

    A unigram model's file has these scores.  That of another kind lists its pieces from common
    to rare, with whole numbers for scores, and says no more about how common they are; there
    the piece at rank r has a probability in proportion to 1 / (r + 50).  Control
    symbols and pieces that would run over the start of a word are left out, and so are
    those of several spaces unless ``space_runs`` is set.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, f"{name}.model"))
    plain = [i for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)]
    named = [(model.id_to_piece(i), model.get_score(i)) for i in plain]
    named = [(p, score) for p, score in named if MARK not in (p.lstrip(MARK) if space_runs else p[1:])]
    pieces, scores = zip(*named)
    if all(float(s).is_integer() for s in scores):
        weights = [1 / (rank + 50) for rank in range(len(pieces))]
    else:
        weights = [math.exp(s) for s in scores]
    total = sum(weights)
    return {p: math.log(w / total) for p, w in zip(pieces, weights)}
