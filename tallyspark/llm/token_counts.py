"""Token counts of greedy word pieces, without making the pieces.

A word is cut into the longest vocabulary piece it begins with, then the longest
that the rest begins with, and so on. Instead of trying every length, the
vocabulary is a trie whose nodes also say where to go on when the next
character does not fit: each node has a failure link and the number of pieces
that are complete once it is followed. Every character is read once, however
long the word.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.sources.files import read_table

#: Words are runs of letters and digits; every other visible character is one word.
WORD = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Mark of pieces that begin a word in the vocabulary file.
WORD_START = "▁"
VOCABULARY = "piece_bpe_32k.model"
_MEMO = 1_000_000


class PieceCounter:
    """Counts the pieces of a word, for a vocabulary of first pieces and later pieces.

    A word that the vocabulary cannot cover counts as one unknown token.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        ends = {self._add(root, piece) for root, pieces in ((0, first), (1, later)) for piece in pieces if piece}
        #: Node to go on from when no child fits, or -1, and the pieces complete by then.
        self.fail = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        self._link(ends)
        self.words: dict[str, int] = {}

    def _add(self, node: int, piece: str) -> int:
        for c in piece:
            if c not in self.children[node]:
                self.children[node][c] = len(self.children)
                self.children.append({})
            node = self.children[node][c]
        return node

    def _link(self, ends: set[int]) -> None:
        level = deque([0, 1])
        while level:
            parent = level.popleft()
            for c, node in self.children[parent].items():
                level.append(node)
                if node in ends:
                    self.fail[node], self.popped[node] = 1, 1
                    continue
                back, popped = self.fail[parent], self.popped[parent]
                while back >= 0 and c not in self.children[back]:
                    popped += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.children[back][c], popped

    def count(self, word: str) -> int:
        """Pieces of a word; 0 where the vocabulary cannot cover it."""
        node, pieces = 0, 0
        for c in word:
            while c not in self.children[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 0
            node = self.children[node][c]
        while node != 1:
            pieces += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return 0
        return pieces

    def count_text(self, text: str | None) -> tuple[int, int, int]:
        """Words, tokens and unknown words of a text; none for null."""
        words = WORD.findall(text or "")
        known = self.words
        if len(known) > _MEMO:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.count(w)
        pieces = [known[w] for w in words]
        unknown = pieces.count(0)
        return len(words), sum(pieces) + unknown, unknown


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """First and later pieces of a sentence-piece model file.

    A piece with the word mark begins words, one without it continues them.
    Single characters may do both. Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in ids]
    first = [p.removeprefix(WORD_START) for p in pieces if p.startswith(WORD_START) or len(p) == 1]
    return first, [p for p in pieces if not p.startswith(WORD_START)]


def with_token_count(docs: DataFrame, first: list[str], later: list[str], text: str = "text", out: str = "tokens") -> DataFrame:
    """Add a struct ``out`` of ``n_words``, ``n_tokens`` and ``n_unknown``.

    An unknown word counts as one token. Null and empty texts have zeros. All
    rows and columns stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast((first, later))
    made: list[PieceCounter] = []

    @F.pandas_udf("struct<n_words:bigint,n_tokens:bigint,n_unknown:bigint>")
    def count(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(PieceCounter(*sent.value))
        return pd.DataFrame([made[0].count_text(t) for t in texts], columns=["n_words", "n_tokens", "n_unknown"])

    return docs.withColumn(out, count(col(text)))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every stored document.

    ``vocabulary`` is a sentence-piece model file; without one, that of
    VOCABULARY in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_token_count(docs, *read_pieces(path)).select("doc_id", "tokens.*")
