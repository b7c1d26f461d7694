"""A vocabulary's normaliser as a transducer that rewrites characters before pieces are matched."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np


def charsmap_rules(charsmap: bytes) -> tuple[tuple[str, str], ...]:
    """The (source, replacement) rules of a SentencePiece model's compiled character map.

    The map is the size of a double-array trie, the trie, and the replacements,
    each closed by a zero byte.  The sources are read level by level.
    """
    if not charsmap:
        return ()
    size = int.from_bytes(charsmap[:4], "little")
    cells = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
    texts, labels = charsmap[4 + size :], np.arange(1, 256)
    nodes, sources, rules = np.zeros(1, np.int64), [b""], []
    while len(nodes):
        cell = cells[nodes]
        children = nodes ^ (cell >> 10 << ((cell & 0x200) >> 6))
        for i in np.flatnonzero(cell & 0x100):
            start = int(cells[children[i]] & 0x7FFFFFFF)
            rules.append((sources[i].decode(), texts[start : texts.index(0, start)].decode()))
        reached = children[:, None] ^ labels
        inside = reached < len(cells)
        parent, label = np.nonzero(inside & ((cells[np.where(inside, reached, 0)] & 0x800000FF) == labels))
        sources = [sources[p] + bytes([b + 1]) for p, b in zip(parent.tolist(), label.tolist())]
        nodes = reached[parent, label]
    return tuple(sorted(rules))


class Normaliser:
    """Rewrites the longest source that starts at each character and copies characters where none does.

    States are the prefixes of the sources.  Only stretches that can hold a
    source are walked: a character that is one, or starts one and has a later
    character of a source behind it.  With ``trims``, spaces at the ends go
    and repeated ones become one.
    """

    def __init__(self, rules: Iterable[tuple[str, str]], trims: bool):
        self.trims = trims
        self.arcs: dict[tuple[int, str], int] = {}
        self.output: dict[int, str] = {}
        whole, first, later = set(), set(), set()
        for source, replacement in rules:
            state = 0
            for character in source:
                state = self.arcs.setdefault((state, character), len(self.arcs) + 1)
            self.output[state] = replacement
            (first if source[1:] else whole).add(source[0])
            later.update(source[1:])
        one, start, rest = ("[" + "".join(map(re.escape, sorted(s))) + "]" if s else "(?!)" for s in (whole, first, later))
        self.stretch = re.compile(f"(?:{one}|{start}(?={rest}))(?:{rest})*") if self.output else None

    def rewrite(self, stretch: re.Match) -> str:
        text, written, at = stretch.group(), [], 0
        while at < len(text):
            state, stop, best = 0, at + 1, text[at]
            for place in range(at, len(text)):
                state = self.arcs.get((state, text[place]))
                if state is None:
                    break
                if state in self.output:
                    stop, best = place + 1, self.output[state]
            written.append(best)
            at = stop
        return "".join(written)

    def __call__(self, text: bytes) -> bytes:
        if self.stretch:
            text = self.stretch.sub(self.rewrite, text.decode()).encode()
        return re.sub(b"  +", b" ", text).strip(b" ") if self.trims else text
