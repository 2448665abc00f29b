"""SentencePiece encoding and decoding with scores shared between words.

A piece never reaches across the start of a marked word (blanks followed by
other characters), so each distinct word is encoded once. The distinct words
are visited in sorted order, which walks their trie depth first: the forward
scores of the characters that a word shares with the one before it are kept.

Vocabularies of log-probabilities take the segmentation with the largest sum.
Vocabularies of merge ranks take the one that the merges lead to. There, too,
the last piece of every prefix is all that the next character needs to know:
it is the one piece that stays apart from the prefix's piece before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.arrays import SLICE_BYTES, text_slices

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Bounds of what a worker remembers; two workers for each core hold this much for as long as they live.
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 250_000
_UNKNOWN_PENALTY = 10.0


class Pieces:
    """A vocabulary: text pieces with ids and scores, and the ids of single bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], unknown_id: int, by_rank: bool):
        self.pieces, self.byte_ids, self.unknown_id, self.by_rank = pieces, byte_ids, unknown_id, by_rank
        self.beginnings = {piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}
        self.lowest = min((s for _, s in pieces.values()), default=0.0) - _UNKNOWN_PENALTY
        self._apart: dict[tuple[str, str], bool] = {}
        self._steps: dict[str, tuple[str, tuple[int, ...]]] = {}

    @classmethod
    def of_model(cls, model) -> Pieces:
        """The vocabulary of a loaded SentencePiece model."""
        pieces, byte_ids = {}, {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[model.id_to_piece(i)] = i, model.get_score(i)
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("pieces that reach across words aren't supported")
        ranks = all(score <= 0 and score == int(score) for _, score in pieces.values())
        return cls(pieces, [byte_ids[b] for b in range(256)] if len(byte_ids) == 256 else [], model.unk_id(), ranks)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text ends at just these two pieces; the left one may be empty."""
        pair = left, right
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            known = self._apart[pair] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def _step(self, seen: str) -> tuple[str, tuple[int, ...]]:
        """What matters of the characters seen, and the lengths of the pieces that may end here, longest first.

        That is the longest ending that begins a piece; every piece that ends here ends it too.
        """
        ending = seen
        while ending and ending not in self.beginnings:
            ending = ending[1:]
        lengths = (*(n for n in range(len(ending), 1, -1) if ending[-n:] in self.pieces), 1)
        if len(self._steps) >= REMEMBERED_PAIRS:
            self._steps.clear()
        self._steps[seen] = ending, lengths
        return ending, lengths

    def encode_sorted(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each of the sorted distinct words."""
        pieces, steps, apart = self.pieces, self._steps, self._apart
        before, scores, last, endings = "", [0.0], [""], [""]
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], last[shared + 1 :], endings[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                seen = endings[-1] + word[end - 1]
                ending, lengths = steps.get(seen) or self._step(seen)
                best, chosen = None, word[end - 1]
                for length in lengths:
                    piece = word[end - length : end]
                    if self.by_rank:
                        pair = last[end - length], piece
                        known = apart.get(pair)
                        if self._stay_apart(*pair) if known is None else known:
                            chosen = piece
                            break
                    else:
                        found = pieces.get(piece)
                        score = scores[end - length] + (found[1] if found else self.lowest)
                        if best is None or score > best:
                            best, chosen = score, piece
                scores.append(best or 0.0)
                last.append(chosen)
                endings.append(ending)
            before = word
            parts, end = [], len(word)
            while end:
                parts.append(last[end])
                end -= len(last[end])
            ids: list[int] = []
            for piece in reversed(parts):
                if found := pieces.get(piece):
                    ids.append(found[0])
                else:
                    ids += [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown_id]
            yield ids

    def spellings(self) -> list[bytes]:
        """The bytes that each id stands for."""
        size = max([*(i for i, _ in self.pieces.values()), *self.byte_ids, self.unknown_id]) + 1
        out = [b""] * size
        for piece, (i, _) in self.pieces.items():
            out[i] = piece.replace(BLANK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        out[self.unknown_id] = " ⁇ ".encode()
        return out


@lru_cache(maxsize=2)
def _load(path: str):
    """The model and its vocabulary, kept for the later tasks of a worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, Pieces.of_model(model)


def _encoded(file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pieces = _load(SparkFiles.get(file))
        known: dict[str, bytes] = {}
        for batch in batches:
            ids, sizes = [], []
            for row, end, _, _ in text_slices(batch["text"], SLICE_BYTES // 2):
                texts = [WORD.findall(model.normalize(t)) if t else [] for t in batch["text"].slice(row, end - row).to_pylist()]
                new = sorted({w for words in texts for w in words if w not in known})
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known = {}
                    new = sorted({w for words in texts for w in words})
                for word, found in zip(new, pieces.encode_sorted(new)):
                    known[word] = array("i", found).tobytes()
                for words in texts:
                    joined = b"".join([known[w] for w in words])
                    ids.append(joined)
                    sizes.append(len(joined) // 4)
            flat = np.frombuffer(b"".join(ids), dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c != "text"), lists], names=[*(c for c in batch.schema.names if c != "text"), "ids"])

    return run


def _decoded(file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _load(SparkFiles.get(file))[1].spellings().__getitem__
        for batch in batches:
            texts = [b"".join(map(spell, ids.values.to_numpy().tolist())).decode(errors="replace").removeprefix(" ") if ids.is_valid else None for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return run


def _shipped(df: DataFrame, model_path: str) -> str:
    """Give the model file to all executors; returns the name under which tasks find it."""
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rsplit("/", 1)[-1]


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every whole text: doc_id, ids (array of int) and n_pieces.

    `documents` has doc_id and text; other columns are ignored. A null or empty
    text has no pieces. The model's own text normalisation applies.
    """
    rows = documents.select("doc_id", "text")
    encoded = rows.mapInArrow(_encoded(_shipped(rows, model_path)), f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>")
    return encoded.withColumn("n_pieces", F.size("ids").cast("long"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add `decoded`, the text that the piece ids in `ids` stand for; null ids give null."""
    shape = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(_decoded(_shipped(encoded, model_path)), f"{shape}, decoded string")


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """What `decode_pieces` makes of `encode_texts`, in one pass: a core runs one worker with one vocabulary, not two.

    Null and empty texts have no pieces and decode to an empty text; repeated rows stay.
    """
    rows = documents.select("doc_id", "text")
    file = _shipped(rows, model_path)
    encode, decode = _encoded(file), _decoded(file)
    both = rows.mapInArrow(lambda batches: decode(encode(batches)), f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>, decoded string")
    return both.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "decoded")
