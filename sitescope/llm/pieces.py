"""Subword encoding and decoding: Viterbi over a vocabulary of pieces with log scores.

The pieces lie in a double-array trie. A text is split where a space follows another
character, since no piece reaches across; each distinct chunk of a slice is then segmented
once, all of them in step. Characters outside the vocabulary become their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sitescope.llm.text import code_points, slices

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Scores are whole multiples of 1/1024, so that equal sums compare as equal.
UNIT = 1024


@dataclass
class Vocabulary:
    """Pieces by id with their scores in units of 1/1024, and the ids of the 256 byte pieces."""

    pieces: list[str]
    kinds: np.ndarray
    scores: np.ndarray
    bytes: np.ndarray
    unknown_id: int
    trie: Trie = field(init=False)

    def __post_init__(self):
        usable = np.flatnonzero((self.kinds == NORMAL) | (self.kinds == USER_DEFINED))
        if any(MARK in self.pieces[i].lstrip(MARK) for i in usable):
            raise ValueError("a piece that reaches across words can't be segmented word by word")
        self.unknown_score = int(self.scores[usable].min()) - 10 * UNIT
        self.trie = Trie({self.pieces[i]: int(i) for i in usable})


class Trie:
    """A double-array trie: the child of state s by character c is base[s] + c, if check there is s."""

    def __init__(self, words: dict[str, int]):
        letters = sorted({c for word in words for c in word})
        self.alphabet = np.zeros(0x110000, np.int32)
        self.alphabet[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.longest = max(map(len, words), default=0)
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for word, number in words.items():
            node = 0
            for code in self.alphabet[[ord(c) for c in word]].tolist():
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][code]
            ends[node] = number
        size = len(children) + 2 * len(letters) + 2
        used = bytearray(size)
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        place, free = [0] * len(children), 1
        used[0] = 1
        for node in self._order(children):
            below = children[node]
            if not below:
                continue
            while used[free]:
                free += 1
            codes, at = sorted(below), free
            while True:
                start = at - codes[0]
                if start >= 0:
                    if start + codes[-1] >= len(used):
                        more = len(used)
                        used.extend(bytes(more))
                        base, check, value = np.append(base, np.zeros(more, np.int32)), np.append(check, np.full(more, -1, np.int32)), np.append(value, np.full(more, -1, np.int32))
                    if not any(used[start + c] for c in codes):
                        break
                at += 1
            base[place[node]] = start
            for c in codes:
                used[start + c] = 1
                check[start + c], value[start + c], place[below[c]] = place[node], ends[below[c]], start + c
        self.base, self.check, self.value = base, np.append(check, np.full(len(letters) + 1, -1, np.int32)), value

    @staticmethod
    def _order(children: list[dict[int, int]]) -> list[int]:
        """Parents before their children."""
        order = [0]
        for node in order:
            order.extend(children[node].values())
        return order

    def matches(self, codes: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the positions where a word of that length begins, and its number.

        ``room`` is how many characters are left from each position to the end of its chunk.
        """
        at, state = np.arange(len(codes)), np.zeros(len(codes), np.int32)
        for length in range(1, self.longest + 1):
            inside = room[at] >= length
            at, state = at[inside], state[inside]
            code = codes[at + length - 1]
            child = self.base[state] + code
            ok = (self.check[child] == state) & (code > 0)
            at, state = at[ok], child[ok]
            if not len(at):
                return
            number = self.value[state]
            yield length, at[number >= 0], number[number >= 0]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file on the driver.

    A unigram model holds log scores. A file of merges holds ranks instead; its pieces get
    the log probability that Zipf's law gives to their place in the file.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = np.array([p.type for p in model.pieces])
    scores = np.array([p.score for p in model.pieces], float)
    if model.trainer_spec.model_type != 1:
        rank = np.cumsum(kinds == NORMAL)
        scores = -np.log(np.maximum(rank, 1)) - np.log((1 / np.arange(1, rank[-1] + 1)).sum())
    pieces = [p.piece for p in model.pieces]
    by_name = {p: i for i, p in enumerate(pieces)}
    return Vocabulary(pieces, kinds, np.rint(scores * UNIT).astype(np.int64), np.array([by_name.get(f"<0x{i:02X}>", -1) for i in range(256)]), int(np.flatnonzero(kinds == UNKNOWN)[0]))


def chunks(column: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Distinct chunks of the texts, the chunks in text order as places among these, and where each text's begin.

    A text gets a space in front, and a chunk is a run of spaces with what follows it.
    """
    column = pc.fill_null(column, "")
    column = pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(" ", column, ""))
    column = pa.concat_arrays([column, pa.array([""])])  # always a fresh array, without an offset
    _, offsets, data = column.buffers()
    text_start = np.frombuffer(offsets, np.int32)[: len(column)]
    octets = np.frombuffer(data, np.uint8)[: text_start[-1]] if data else np.zeros(0, np.uint8)
    space = octets == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[text_start[:-1][np.diff(text_start) > 0]] = True
    starts = np.flatnonzero(begins)
    cuts = np.append(starts, len(octets)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), data) if len(starts) else pa.array([], pa.string())
    coded = parts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, text_start)


def segment_all(distinct: list[str], vocabulary: Vocabulary, block: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """``segment`` over blocks of chunks, small enough for the processor's cache."""
    done = [segment(distinct[i : i + block], vocabulary) for i in range(0, len(distinct), block)]
    sizes = [np.diff(begins) for _, begins in done]
    return np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in done)]), np.append(0, np.cumsum(np.concatenate([np.zeros(0, int), *sizes])))


def segment(distinct: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each chunk, one after the other, and where each chunk's begin (with the end at last).

    Of paths with equal scores, the one whose last piece starts first wins, at every position.
    """
    points, start = code_points([c.replace(" ", MARK) for c in distinct], after="")
    start = np.append(start, len(points))
    length = np.diff(start)
    trie, n = vocabulary.trie, len(points)
    codes = trie.alphabet[points]
    offset = np.arange(n) - np.repeat(start[:-1], length)
    edges = [(at, np.full(len(at), size), number, vocabulary.scores[number]) for size, at, number in trie.matches(codes, np.repeat(start[1:], length) - np.arange(n))]
    single = np.zeros(n, bool)
    if edges:
        single[edges[0][0][edges[0][1] == 1]] = True
    alone = np.flatnonzero(~single)
    edges.append((alone, np.ones(len(alone), int), np.full(len(alone), -1), np.full(len(alone), vocabulary.unknown_score)))
    at, size, number, score = (np.concatenate(x) for x in zip(*edges))
    key = offset[at] * (trie.longest + 2) + np.where(number < 0, trie.longest + 1, size)
    order = np.argsort(key, kind="stable")
    at, size, number, score, key = at[order], size[order], number[order], score[order], key[order]
    best, last, piece = np.full(n + len(length) + 1, np.iinfo(np.int64).min // 2), np.zeros(n + len(length) + 1, np.int32), np.zeros(n + len(length) + 1, np.int32)
    shift = np.repeat(np.arange(len(length)), length)  # each chunk has one more boundary than characters
    best[start[:-1] + np.arange(len(length))] = 0
    cuts = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):  # every boundary is reached at most once in a step
        begin = at[a:b] + shift[at[a:b]]
        end, total = begin + size[a:b], best[begin] + score[a:b]
        better = total > best[end]
        end = end[better]
        best[end], last[end], piece[end] = total[better], size[a:b][better], number[a:b][better]
    used = np.zeros(len(best), bool)
    here, first = start[1:] + np.arange(len(length)), start[:-1] + np.arange(len(length))
    while len(here):
        open_ = here > first
        here, first = here[open_], first[open_]
        used[here] = True
        here = here - last[here]
    ends = np.flatnonzero(used)
    ids, count = piece[ends], np.ones(len(ends), np.int64)
    owner = np.searchsorted(start[:-1] + np.arange(len(length)), ends, side="left") - 1
    odd = np.flatnonzero(ids < 0)
    if len(odd):
        if (vocabulary.bytes >= 0).all():
            octets = [chr(c).encode("utf-8", "surrogatepass") for c in points[ends[odd] - owner[odd] - 1].tolist()]
            count[odd] = [len(x) for x in octets]
            out = np.repeat(ids, count)
            out[out < 0] = vocabulary.bytes[np.frombuffer(b"".join(octets), np.uint8)]
            ids = out
        else:
            ids[odd] = vocabulary.unknown_id
    begins = np.zeros(len(length) + 1, np.int64)
    np.cumsum(np.bincount(owner, count, len(length)), out=begins[1:])
    return ids, begins


def spread(values: np.ndarray, begins: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen groups of ``values`` one after the other; group i is values[begins[i]:begins[i + 1]]."""
    size = np.diff(begins)[chosen]
    ends = np.cumsum(size)
    return values[np.repeat(begins[chosen] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def encode_column(texts: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Piece ids of each text."""
    distinct, order, text_start = chunks(texts)
    ids, begins = segment_all(distinct.to_pylist(), vocabulary)
    offsets = np.append(0, np.cumsum(np.diff(begins)[order]))[text_start]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(spread(ids, begins, order), pa.int32()))


def spellings(vocabulary: Vocabulary) -> pa.BinaryArray:
    """What each piece id stands for: markers are spaces, byte pieces their byte, control pieces nothing."""
    values = [p.replace(MARK, " ").encode() if k in (NORMAL, USER_DEFINED) else b"" for p, k in zip(vocabulary.pieces, vocabulary.kinds)]
    for octet, number in enumerate(vocabulary.bytes):
        if number >= 0:
            values[number] = bytes([octet])
    values[vocabulary.unknown_id] = " ⁇ ".encode()
    return pa.array(values, pa.binary())


def decode_column(lists: pa.ListArray, spelled: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of piece ids, without the space that encoding puts in front."""
    offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
    _, cuts, data = pa.concat_arrays([spelled.take(lists.flatten()), pa.array([b""])]).buffers()
    at, octets = np.frombuffer(cuts, np.int32)[offsets].tolist(), data.to_pybytes() if data else b""
    return pa.array([octets[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at[:-1], at[1:])], pa.string())


def _schema(df: DataFrame, dropped: str, added: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != dropped and f.name not in added] + [T.StructField(*x) for x in added.items()])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the column ``text`` by ``pieces``, the piece ids of the whole text, and ``restored``.

    ``restored`` tells whether decoding the pieces gives the text again; a text that holds the marker itself
    gets spaces for it. A null or empty text has no pieces and counts as restored. Other columns and repeated rows pass through.
    """
    schema = _schema(docs, "text", {"pieces": T.ArrayType(T.IntegerType()), "restored": T.BooleanType()})
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(shared.value)
        for part in slices(batches, limit=1_000_000):
            texts = pc.fill_null(part.column("text"), "")
            pieces = encode_column(texts, shared.value)
            restored = pc.equal(decode_column(pieces, spelled), texts)
            yield pa.RecordBatch.from_arrays([*(part.column(f) for f in schema.names[:-2]), pieces, restored], schema.names)

    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the column ``pieces`` by ``text``: markers become spaces, byte pieces their byte.

    The space that encoding puts in front is taken off again. Bytes that are no UTF-8 become U+FFFD;
    null pieces give an empty text. Other columns and repeated rows pass through.
    """
    schema = _schema(encoded, "pieces", {"text": T.StringType()})
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(shared.value)
        for batch in batches:
            for part in (batch.slice(begin, 200) for begin in range(0, batch.num_rows, 200)):
                yield pa.RecordBatch.from_arrays([*(part.column(f) for f in schema.names[:-1]), decode_column(part.column("pieces"), spelled)], schema.names)

    return encoded.mapInArrow(decode, schema)
