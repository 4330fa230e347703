"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

A word's best segmentation is the one with the highest sum of piece scores.
The words are taken in sorted order, which walks their trie depth first: the
forward scores of a prefix are computed once and serve every word below it,
and a word's count is read off at its terminal node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hrledger.llm.hashing import slices, text_bytes, word_bounds
from hrledger.llm.wordtable import WordTable

WORD_MARK = "▁"  # opens every word in the vocabulary's pieces


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with their unigram log-probabilities.

    The vocabulary lists its pieces by falling frequency and has no probabilities, so
    piece number r gets those of Zipf's law, ``-log(r + 1)`` less the log of their sum.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usable.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / r for r in range(1, len(usable) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(usable, 1)}


def count_words(words: list[str], pieces: dict[str, float]) -> list[int]:
    """The number of tokens in each word's best segmentation; of equal ones, the one with fewest tokens.

    A character that no piece covers counts as one token per UTF-8 byte, each scored below every piece.
    """
    longest = max(map(len, pieces), default=1)
    byte_score = min(pieces.values(), default=0.0) - 10.0
    get = pieces.get
    counts = [0] * len(words)
    scores, tokens = [0.0], [0]  # of the prefix of each length on the path from the root
    path = ""
    for k in sorted(range(len(words)), key=words.__getitem__):
        word = words[k]
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del scores[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            width = len(word[end - 1].encode("utf-8", "replace"))
            best, fewest = scores[end - 1] + width * byte_score, tokens[end - 1] + width
            for start in range(max(0, end - longest), end):
                score = get(word[start:end])
                if score is not None:
                    score += scores[start]
                    if score > best or score == best and tokens[start] + 1 < fewest:
                        best, fewest = score, tokens[start] + 1
            scores.append(best)
            tokens.append(fewest)
        path = word
        counts[k] = tokens[-1]
    return counts


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` for every row of ``docs``, over its whole text.

    Words are split at ASCII white space. Null and empty texts have no tokens. Repeated rows
    are counted one by one, and other columns are ignored. Nothing is shuffled: each worker
    keeps the counts of the words it has met, a million at most.
    """
    id_type = docs.schema[id_column].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = WordTable(), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, text_column):
                if table.full:
                    table, known = WordTable(), np.zeros(0, np.int64)
                data, at = text_bytes(part.column(text_column))
                starts, ends, first = word_bounds(data, at)
                numbers, new = table.number(data, starts, ends)
                fresh = count_words([WORD_MARK + w.decode("utf-8", "replace") for w in new], pieces)
                known = np.concatenate((known, np.array(fresh, np.int64)))
                sums = np.concatenate(([0], np.cumsum(known[numbers])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column), pa.array(np.diff(first)), pa.array(np.diff(sums[first]))],
                    names=[id_column, "n_words", "n_tokens"],
                )

    return docs.select(id_column, text_column).mapInArrow(count, f"{id_column} {id_type.simpleString()}, n_words long, n_tokens long")
