"""Count the tokens of a unigram tokenizer without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.  Over
its matches a Viterbi recursion carries the best score and the number of pieces of the
best split, and nothing that would be needed to spell the split out.  White space counts
like any other text.  No piece runs over the start of a word, so words are split one by
one with the spaces before them; they repeat, so each task works a common one out once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import words
from loanbook.llm.vocabulary import MARK

#: What a character outside the vocabulary scores below the rarest piece.
UNKNOWN_PENALTY = 10.0
#: How many parts of texts a task remembers, and the longest of them in bytes.
WORDS_KEPT = 500_000
LONGEST_KEPT = 100


class PieceCounter(dict):
    """(pieces, score) of the best split of each part of a text, given as UTF-8 with spaces for marks.

    Ties go the way of the tokenizer: of equal splits up to a character, the one whose
    last piece is longest.  A character outside the vocabulary becomes its UTF-8 bytes.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__()
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._reach = max(map(len, scores)) + 1
        # Line ends and the like part the words too, unless a piece joins them with other characters.
        joined = set().union(*(piece for piece in scores if len(piece) > 1))
        alone = re.escape("".join(c for c in "\t\n\v\f\r" if c not in joined).encode())
        self._parts = re.compile(rb" *[^ %b]+| +" % alone + (rb"|[%b]" % alone if alone else b""))

    def parts(self, text: str | None) -> Iterator[bytes]:
        """The parts of a text that no piece joins; the first begins with a space of its own."""
        if text:
            yield from (found[0] for found in self._parts.finditer(b" " + text.encode("utf-8", "replace")))

    def __missing__(self, part: bytes) -> tuple[int, float]:
        text = part.decode("utf-8", "replace").replace(" ", MARK)
        # Results are kept only as far back as the longest piece reaches, so long parts take no more memory.
        reach = min(self._reach, len(text) + 1)
        best, count = [0.0] * reach, [0] * reach
        matches = self._pieces.iter(text)
        at, match = next(matches, (-1, None))
        for end, character in enumerate(text):
            top, pieces, single = None, 0, False
            while at == end:  # pieces that end at one place come longest first
                length, score = match
                single |= length == 1
                start = (end + 1 - length) % reach
                total = best[start] + score
                if top is None or total > top:
                    top, pieces = total, count[start] + 1
                at, match = next(matches, (-1, None))
            before = end % reach
            if not single and (top is None or best[before] + self._unknown > top):
                top, pieces = best[before] + self._unknown, count[before] + len(character.encode())
            after = (end + 1) % reach
            best[after], count[after] = top, pieces
        result = count[len(text) % reach], best[len(text) % reach]
        if len(self) < WORDS_KEPT and len(part) <= LONGEST_KEPT:
            self[part] = result
        return result


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_words, n_tokens, token_score) of every row under the unigram model ``scores``.

    ``token_score`` is the natural logarithm of the best split's probability.  Tokens are
    those of the whole text, white space included; words are what ASCII white space parts.
    Null and empty texts have no tokens and score 0; repeated rows are counted each; an
    empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceCounter(scores)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py()
                pieces, total = 0, 0.0
                for part in known.parts(text):
                    count, score = known[part]
                    pieces, total = pieces + count, total + score
                rows.append((len(words(text)), pieces, total))
            columns = zip(*rows) if rows else ((), (), ())
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["id", "n_words", "n_tokens", "token_score"],
            )

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, n_tokens long, token_score double"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
