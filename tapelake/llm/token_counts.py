"""Token counts of documents under a unigram tokenizer.

A word's best split into pieces depends only on its letters, and words with a
common beginning share the work for it.  The distinct words of a block are
taken in the order of a trie's depth-first walk: the path from the root holds
the best score and token count of each beginning, and a word only adds the
letters below the last branch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.llm.tasks import map_batches
from tapelake.llm.words import BLANKS, blocks, split_words

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
_BLOCK = 16 << 20


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log probabilities.

    The file of a merge-based vocabulary has ranks, not probabilities, so a
    piece's probability is taken as inverse to its rank (Zipf's law).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


class PieceTrie:
    """Best splits of words into ``pieces``; a letter that no piece covers counts as its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0

    def counts(self, words: Iterable[str]) -> list[int]:
        """Tokens of each word; ``words`` in ascending order."""
        path, score, tokens, counts = "", [0.0], [0], []
        get, longest = self.pieces.get, self.longest
        for word in words:
            word = WORD_START + word
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del score[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                best, count = score[end - 1] + size * self.unknown, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    found = get(word[start:end])
                    if found is not None and score[start] + found > best:
                        best, count = score[start] + found, tokens[start] + 1
                score.append(best)
                tokens.append(count)
            path = word
            counts.append(tokens[-1])
        return counts


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``row`` (all columns of ``docs`` but ``text``), ``n_words, n_tokens``.

    Words are runs of characters other than blanks, unchanged; null and empty
    texts have none.  Nothing is shuffled: a task splits each distinct word of a
    block once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))

    def count(batches):
        trie = PieceTrie(shared.value)
        for batch in blocks(batches, max_bytes=_BLOCK):
            found = split_words(batch.column("text"), BLANKS)
            _, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            data = found.data.tobytes()
            words = [data[a:b].decode() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
            order = sorted(range(len(words)), key=words.__getitem__)
            tokens = np.zeros(len(words), np.int64)
            tokens[order] = trie.counts(words[i] for i in order)
            sums = np.r_[0, np.cumsum(tokens[which])][found.first]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found.counts()), pa.array(np.diff(sums))], names=["row", "n_words", "n_tokens"])

    kind = rows.schema["row"].dataType.simpleString()
    return map_batches(rows, count, f"row {kind}, n_words bigint, n_tokens bigint")
