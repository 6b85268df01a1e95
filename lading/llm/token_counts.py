"""Token counts under a unigram tokenizer, without producing the tokens.

A unigram tokenizer cuts a word into the vocabulary pieces with the highest total score.
An Aho-Corasick automaton lists all pieces that occur in a word in one pass; a forward
dynamic program keeps, for each place in the word, the best score and how many pieces it
took.  Of equally good ways to reach a place the first found by start position wins, as in
the tokenizer, so that the counts agree piece for piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lading.llm.common import map_batches

WORD_START = "▁"
# How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
# Distinct words whose counts a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class UnigramCounter:
    """Counts of pieces per text; words are separated by white space and start with a mark.

    Neighbouring unknown characters are one unknown piece.
    """

    def __init__(self, vocabulary: dict[str, float]):
        import ahocorasick
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self._single = {piece for piece in vocabulary if len(piece) == 1}
        self._known = self._fresh()

    def _fresh(self) -> dict[str, int]:
        count = self.count_word

        class Known(dict):
            def __missing__(self, word: str) -> int:
                self[word] = found = count(word)
                return found
        return Known()

    def count(self, text: str) -> int:
        if len(self._known) > REMEMBERED_WORDS:
            self._known = self._fresh()
        return sum(map(self._known.__getitem__, text.split()))

    def count_word(self, word: str) -> int:
        """Pieces of the best way to cut a word; matches come by end, the longest first."""
        word = WORD_START + word
        best, pieces = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        if not self._single.issuperset(word):
            return self._count_with_unknown(word, best, pieces)
        done = -1
        for last, (length, score) in self._pieces.iter(word):
            before = last + 1 - length
            total = best[before] + score
            if last != done or total > best[last + 1]:
                best[last + 1], pieces[last + 1], done = total, pieces[before] + 1, last
        return pieces[-1]

    def _count_with_unknown(self, word: str, best: list[float], pieces: list[int]) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self._pieces.iter(word):
            ending[last].append(match)
        unknown = [False] * len(best)
        for last, found in enumerate(ending):
            lone = word[last] not in self._single
            if lone:
                found.append((1, self._unknown))
            top = None
            for length, score in found:
                total = best[last + 1 - length] + score
                if top is None or total > top:
                    top, chosen = total, length
            before, lone = last + 1 - chosen, lone and chosen == 1
            best[last + 1], unknown[last + 1] = top, lone
            pieces[last + 1] = pieces[before] + (not (lone and unknown[before]))
        return pieces[-1]


_counters: dict[str, UnigramCounter] = {}


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of unigram pieces of each whole text in ``into`` instead of the text.

    ``model_file`` has to be readable under that path on every executor.  A null text or
    one of white space has 0 tokens.  All other columns and rows stay; a column named like
    ``into`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, into)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _counters:
            _counters[model_file] = UnigramCounter(read_vocabulary(model_file))
        counter = _counters[model_file]
        for batch in batches:
            counts = pa.array([counter.count(x or "") for x in batch[text_col].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), counts], [*rest, into])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in rest]
    return map_batches(docs.select(*rest, F.col(text_col)), count, ", ".join([*fields, f"`{into}` long"]))
