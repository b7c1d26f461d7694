"""Vocabulary pieces as a weighted automaton, and searches of word lattices with it.

A lattice holds every way to write a word as a sequence of pieces.  Many words
are searched together: sorted words form a prefix tree, and the forward scores
of a prefix are computed once for all words that share it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brewlens.llm.normaliser import Normaliser, charsmap_rules

#: Natural-log weight of writing one byte by its own number, per byte; below that of any piece.
BYTE_WEIGHT = -30.0

#: Prefix-tree bytes searched at a time.
SEARCH_BYTES = 1_000_000

#: Separates the parts of a text; no UTF-8 text holds this byte.
PART_END = b"\xff"

DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with natural-log weights.

    ``pieces[i]`` are the bytes that id ``i`` stands for (a space marks a word
    start), empty for control ids, which no text contains.  ``byte_ids[b]`` is
    the id that writes byte ``b`` by number.  ``rules`` and ``trims`` are those
    of the Normaliser that texts go through first.
    """

    pieces: tuple[bytes, ...]
    weights: tuple[float, ...]
    byte_ids: tuple[int, ...]
    rules: tuple[tuple[str, str], ...] = ()
    trims: bool = False

    def __hash__(self) -> int:
        return hash((len(self.pieces), self.pieces[-1], self.weights[-1], len(self.rules), self.trims))

    @property
    def written(self) -> list[bytes]:
        """What each id stands for in a text."""
        out = list(self.pieces)
        for byte, number in enumerate(self.byte_ids):
            out[number] = bytes([byte])
        return out


@lru_cache(maxsize=2)
def normaliser(vocabulary: Vocabulary) -> Normaliser:
    """Compiled once in each worker process."""
    return Normaliser(vocabulary.rules, vocabulary.trims)


def units(text: bytes | None, vocabulary: Vocabulary) -> bytes:
    """The normalised ``text`` as the parts that pieces never cross, separated by PART_END.

    A leading space marks the first word like any other.  A part is a line
    break, or a word with the spaces before it.
    """
    text = text and normaliser(vocabulary)(text)
    if not text:
        return b""
    parts = (b" " + text).replace(b" ", PART_END + b" ").replace(b" " + PART_END, b" ")
    return parts.replace(b"\n", PART_END + b"\n" + PART_END)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the pieces of a SentencePiece model file.

    ``path`` is a file, or a folder holding ``piece_bpe_32k.model``; it
    defaults to the folder named by TOKENIZER_DIR.  A unigram model's scores
    are log-probabilities and are taken as they are.  A merge model's scores
    are minus the merge rank; each rank r becomes the log-probability of
    Zipf's law, 1 / (r + 1) over the sum of all.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = path or os.environ["TOKENIZER_DIR"]
    model = SentencePieceProcessor(model_file=os.path.join(path, DEFAULT_MODEL) if os.path.isdir(path) else path)
    size = model.get_piece_size()
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the vocabulary has no byte pieces, so it cannot write every text")
    written = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    spaces = written.normalizer_spec
    if not (spaces.add_dummy_prefix and spaces.escape_whitespaces) or written.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("the vocabulary does not mark every word's start")
    special = {*byte_ids, *(i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    pieces = tuple(b"" if i in special else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size))
    if any(p.rstrip(b" ").count(b" ", len(p) - len(p.lstrip(b" "))) or len(p) > 1 and b"\n" in p for p in pieces):
        raise ValueError("a piece spans several words or lines")
    scores = np.array([model.get_score(i) for i in range(size)])
    usual = np.array([i not in special for i in range(size)])
    if np.all(scores[usual] == np.round(scores[usual])):
        order = np.argsort(-scores[usual], kind="stable")
        ranks = np.empty(len(order))
        ranks[order] = np.arange(len(order))
        scores[usual] = -np.log(ranks + 1) - np.log(np.sum(1 / (np.arange(len(order)) + 1)))
    scores[~usual] = BYTE_WEIGHT
    rules = charsmap_rules(spaces.precompiled_charsmap)
    return Vocabulary(pieces, tuple(scores.tolist()), tuple(byte_ids), rules, spaces.remove_extra_whitespaces)


class Automaton:
    """Prefix automaton of a vocabulary: ``step[state, byte]`` is the next state, -1 at a dead end.

    A state that ends a piece has its ``piece`` and ``weight``.  A single byte
    that is no piece ends the piece that writes it by number.
    """

    def __init__(self, vocabulary: Vocabulary):
        arcs: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for number, piece in enumerate(vocabulary.pieces):
            state = 0
            for byte in piece:
                state = arcs.setdefault((state, byte), len(arcs) + 1)
            if piece:
                ends.setdefault(state, number)
        for byte, number in enumerate(vocabulary.byte_ids):
            ends.setdefault(arcs.setdefault((0, byte), len(arcs) + 1), number)
        inner = sorted({state for state, _ in arcs})  # states without arcs share the last row
        row = np.full(len(arcs) + 1, len(inner), np.int32)
        row[inner] = np.arange(len(inner))
        self.row = row
        self.step = np.full((len(inner) + 1, 256), -1, np.int32)
        for (state, byte), to in arcs.items():
            self.step[row[state], byte] = to
        self.piece = np.full(len(row), -1, np.int32)
        self.weight = np.full(len(row), -np.inf)
        for state, number in ends.items():
            self.piece[state], self.weight[state] = number, vocabulary.weights[number]


@lru_cache(maxsize=2)
def automaton(vocabulary: Vocabulary) -> Automaton:
    """Compiled once in each worker process."""
    return Automaton(vocabulary)


class Lattices:
    """Forward scores of the lattices of ``words``, a sorted Arrow array of distinct byte strings.

    With ``best`` they are the weights of the heaviest path, whose pieces are
    kept (the longest last piece wins a tie); otherwise the log of the summed
    probabilities of all paths.  ``end[i]`` is the tree node of word ``i``.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary, best: bool):
        machine = automaton(vocabulary)
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        starts = np.cumsum(lengths) - lengths
        size = len(data) + 1
        self.score = np.zeros(size)
        self.pieces = np.zeros(size if best else 0, np.int32)  # pieces on the best path to a node
        self.before = np.zeros(size if best else 0, np.int32)  # node where the last piece starts
        self.last = np.zeros(size if best else 0, np.int32)  # the last piece
        self.end = np.zeros(len(words), np.int32)
        alive, at, used = np.flatnonzero(lengths), np.zeros(np.count_nonzero(lengths), np.int64), 1
        # open pieces of the tree's last level, by node: where each starts and its state
        first, opened, states, level, depth = np.zeros(2, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int32), 0, 0
        while len(alive):
            byte = data[starts[alive] + depth]
            key = at * 256 + byte
            fresh = np.concatenate(([True], key[1:] != key[:-1]))
            node = np.cumsum(fresh) - 1
            parent, byte, count = at[fresh], byte[fresh], node[-1] + 1
            inside = parent - level
            many = first[inside + 1] - first[inside] + 1  # its parent's open pieces and a new one
            stop = np.cumsum(many)
            source = np.arange(stop[-1]) + np.repeat(first[inside] - stop + many, many)
            source[stop - 1] = 0
            begun, state = opened[source], states[source]
            begun[stop - 1], state[stop - 1] = parent, 0
            owner = np.repeat(np.arange(count), many)
            state = machine.step[machine.row[state], byte[owner]]
            lives = state >= 0
            begun, state, owner = begun[lives], state[lives], owner[lives]
            weight = machine.weight[state]
            ends = np.flatnonzero(weight > -np.inf)
            whose = owner[ends]
            groups = np.flatnonzero(np.concatenate(([True], whose[1:] != whose[:-1])))
            total = self.score[begun[ends]] + weight[ends]
            new = slice(used, used + count)
            if best:
                self.score[new] = most = np.maximum.reduceat(total, groups)
                top = np.flatnonzero(total == most[whose])
                top = ends[top[np.concatenate(([True], whose[top][1:] != whose[top][:-1]))]]
                self.before[new], self.last[new] = begun[top], machine.piece[state[top]]
                self.pieces[new] = self.pieces[begun[top]] + 1
            else:
                self.score[new] = np.logaddexp.reduceat(total, groups)
            first = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=count))))
            opened, states, level = np.append(begun, 0), np.append(state, 0).astype(np.int32), used
            at, used, depth = node + used, used + count, depth + 1
            ended = lengths[alive] == depth
            self.end[alive[ended]] = at[ended]
            alive, at = alive[~ended], at[~ended]

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of every word's best path, end to end, and how many each word has."""
        counts = self.pieces[self.end]
        place, node = np.cumsum(counts) - 1, self.end
        out = np.zeros(counts.sum(), np.int32)
        while len(node := node[keep := node > 0]):
            place = place[keep]
            out[place] = self.last[node]
            node, place = self.before[node], place - 1
        return out, counts


def search(words: pa.Array, vocabulary: Vocabulary, best: bool):
    """Yield (positions in ``words``, their Lattices) over sorted runs of bounded size."""
    order = pc.sort_indices(words)
    total = np.cumsum(pc.binary_length(words.take(order)).to_numpy(zero_copy_only=False), dtype=np.int64)
    order, start = order.to_numpy(), 0
    while start < len(order):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + SEARCH_BYTES, side="right")))
        part = order[start:stop]
        yield part, Lattices(words.take(pa.array(part)), vocabulary, best)
        start = stop
