"""Subword tokens by the unigram model: the best split of a text into scored pieces.

The pieces are kept in a double-array trie over their UTF-8 bytes.  The Viterbi
search runs over all new words of a batch at once: first every piece is
matched at every position by walking the trie from all positions together,
then the best way to each position is extended from left to right.  Bytes no
piece covers become byte tokens.  A blank is the pieces' white-space marker; a
marker that the text itself holds is written in byte tokens, so decoding gives
back the exact text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import text_batches, text_chunks

MARKER = "▁"
#: Words whose tokens a task remembers before it starts afresh.
KNOWN_WORDS = 400_000


@dataclass
class Trie:
    """Double array: the child of state ``s`` by byte ``c`` is ``t = base[s] + c`` if ``check[t] == s``.

    ``piece`` is the id of the piece that ends in a state, else -1.
    """
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> Trie:
        size = 65536 + 4 * sum(map(len, pieces))
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used = np.zeros(size, dtype=bool)
        used[0] = True
        words = sorted(pieces)
        # Lone children fill the gaps from the floor on; broader nodes are placed further and further on.
        todo, floor, front = [(0, 0, len(words), 0)], 256, 256
        while todo:
            state, low, high, depth = todo.pop()
            if len(words[low]) == depth:
                piece[state] = pieces[words[low]]
                low += 1
            cuts = [i for i in range(low, high) if i == low or words[i][depth] != words[i - 1][depth]]
            if not cuts:
                continue
            codes = np.array([words[i][depth] for i in cuts])
            while used[floor]:
                floor += 1
            start = cls._free_start(used, codes, floor if len(codes) == 1 else max(front, floor))
            front = max(front, start + int(codes[0])) if len(codes) > 1 else front
            base[state] = start
            used[start + codes] = True
            check[start + codes] = state
            for code, a, b in zip(codes, cuts, cuts[1:] + [high]):
                todo.append((start + int(code), a, b, depth + 1))
        size = int(np.flatnonzero(used)[-1]) + 257
        return cls(base[:size], check[:size], piece[:size])

    @staticmethod
    def _free_start(used: np.ndarray, codes: np.ndarray, low: int, span: int = 1024) -> int:
        """The first offset from which the slots of all codes are free."""
        while True:
            starts = low + np.flatnonzero(~used[low:low + span]) - codes[0]
            free = ~used[starts[:, None] + codes].any(axis=1)
            if free.any():
                return int(starts[free.argmax()])
            low += span

    def matches(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces found in the bytes: (start, end, piece id); ``ends`` bounds each position's word."""
        at = np.arange(len(text))
        state = np.zeros(len(text), dtype=np.int32)
        found, depth = [], 0
        while len(at):
            follow = self.base[state] + text[at + depth]
            alive = self.check[follow] == state
            at, state = at[alive], follow[alive]
            depth += 1
            piece = self.piece[state]
            hit = piece >= 0
            found.append((at[hit], at[hit] + depth, piece[hit]))
            alive = at + depth < ends[at]
            at, state = at[alive], state[alive]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (at, at, at)


@dataclass
class PieceModel:
    """A vocabulary ready for encoding and decoding.

    ``written`` has the bytes each id stands for, ``scores`` their log
    probabilities, ``byte_ids`` the token of every single byte.
    """
    trie: Trie
    scores: np.ndarray
    written: list[bytes]
    byte_ids: np.ndarray
    segment: str
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str, ranked: bool = False) -> PieceModel:
        """Read a SentencePiece model file that has byte pieces.

        ``ranked`` is for files whose scores order the pieces without being log
        probabilities, as those of merge-based models do: the score is then that
        of the piece's rank under Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        written, byte_ids, pieces = [b""] * n, np.full(256, -1), {}
        for i in range(n):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(name[1:-1], 16)], written[i] = i, bytes([int(name[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                written[i] = name.replace(MARKER, " ").encode()
                pieces.setdefault(written[i], i)
        if (byte_ids < 0).any():
            raise ValueError(f"{path} has no byte pieces")
        scores = np.array([model.get_score(i) for i in range(n)])
        if ranked:
            order = np.array(sorted(pieces.values(), key=lambda i: -scores[i]))
            zipf = 1 / np.arange(1, len(order) + 1)
            scores[order] = np.log(zipf / zipf.sum())
        scores[byte_ids] = scores[list(pieces.values())].min() - 10
        crossing = any(b" " in p.lstrip(b" ") or b"\n" in p for p in pieces)
        return cls(Trie.of(pieces), scores, written, byte_ids, r"(?s).+" if crossing else r" *[^ \n]+|\n| +")

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of each word: all ids in a row, and where each word's begin (one more than the words)."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        first = np.r_[0, np.cumsum(sizes)]
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        start, end, piece = self.trie.matches(text, first[1:][word])
        alone = np.ones(len(text), dtype=bool)
        alone[start[end == start + 1]] = False
        alone = np.flatnonzero(alone)  # bytes that are no piece of their own
        start, end = np.r_[start, alone], np.r_[end, alone + 1]
        piece = np.r_[piece, self.byte_ids[text[alone]]]
        offset = start - first[word[start]]
        # Offsets of 16 bits are sorted by their digits, in linear time.
        order = np.argsort(offset.astype(np.uint16) if sizes.max(initial=0) < 65536 else offset, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        steps = np.r_[0, np.cumsum(np.bincount(offset))]
        # One more place than bytes per word: the place before each byte, and the word's end.
        place_start, place_end = start + word[start], end + word[start]
        best = np.full(len(text) + len(words), -np.inf)
        best[first[:-1] + np.arange(len(words))] = 0
        came, by = np.zeros(len(best), dtype=np.int64), np.zeros(len(best), dtype=np.int64)
        for a, b in zip(steps, steps[1:]):
            score = best[place_start[a:b]] + self.scores[piece[a:b]]
            better = score > best[place_end[a:b]]
            to = place_end[a:b][better]
            best[to], came[to], by[to] = score[better], place_start[a:b][better], piece[a:b][better]
        at, owner = first[1:] + np.arange(len(words)), np.arange(len(words))
        home = first[:-1] + owner
        taken = []  # per step back from the words' ends: the piece ids, and whose they are
        count = np.zeros(len(words), dtype=np.int64)
        while len(at):
            going = at > home[owner]
            at, owner = at[going], owner[going]
            taken.append((by[at], owner))
            count[owner] += 1
            at = came[at]
        begin = np.r_[0, np.cumsum(count)]
        ids = np.empty(begin[-1], dtype=np.int32)
        for step, (piece, owner) in enumerate(taken, 1):
            ids[begin[owner + 1] - step] = piece
        return ids, begin

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; a word is searched when it is first met."""
        cut = re.compile(self.segment).findall
        # The leading blank gives a text's first word the same pieces as any other's.
        parts = [cut(" " + t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        ids, first = self.encode_words([w.encode("utf-8", "surrogatepass") for w in new])
        ids, first = ids.tobytes(), (4 * first).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(new, first, first[1:]))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), dtype=np.int32) for p in parts]

    def decode(self, ids) -> str:
        """The text of the ids, without the blank that encoding put before it."""
        return b"".join(map(self.written.__getitem__, ids))[1:].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` of their ``text``.

    Every text has the token of a blank at least, null and empty ones just
    that.  Columns of the two names are replaced.
    """
    encode = F.pandas_udf(lambda texts: pd.Series(
        [ids for part in text_chunks(texts) for ids in model.encode(part)], dtype=object), "array<int>")
    return text_batches(docs).withColumn("token_ids", encode("text")).withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_tokens(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """``tokens`` with the ``text`` of their ``token_ids``; null and empty ids give an empty text."""
    decode = F.pandas_udf(lambda rows: pd.Series(
        ["" if ids is None else model.decode(ids.tolist()) for ids in rows], dtype=object), "string")
    return tokens.withColumn("text", decode("token_ids"))
