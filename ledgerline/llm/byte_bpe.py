"""Byte-level BPE as a finite-state transducer, with a streaming decoder.

The tokens of a text follow from left to right. After any number of bytes,
the text read so far has exactly one valid tokenisation, and its last token
can be found by testing that token against the one before it. Bytes still to
come can only replace tokens that start within an unfinished token, so the
earlier ones can be emitted.

``Transducer`` turns this into an automaton. A state lists the unfinished
tokens that the bytes read so far may belong to, each with the token before
it. A step reads a byte and tells which token ends there. States and steps are
built when a text first needs them and then reused. There is a limit to how
many are kept; later ones are built each time they are needed. The frequent
ones come early.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterator, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame

from ledgerline.llm.common import each_text

# Words with a leading space, numbers, punctuation and white space are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 150_000
# Bytes read before tokens are emitted, if they are settled by then.
LOOKAHEAD = 4_096
# Pairs of tokens whose fit is remembered.
MAX_PAIRS = 150_000
# Pieces whose tokens an encoder remembers; most pieces of a corpus are frequent words.
MAX_PIECES = 120_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Vocabulary:
    """Tokens with the merge that forms each one, and the test whether two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._edges: dict[tuple[bytes, bool], list[tuple[bytes, float]]] = {}
        self._fits: dict[int, bool] = {}

    def merge(self, piece: bytes, below: float = float("inf")) -> list[bytes]:
        """``piece`` after all merges of rank under ``below``, lowest rank first and leftmost among equals."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, right: bool) -> list[tuple[bytes, float]]:
        """The parts that stand at one edge of ``token`` while it forms, each with the rank of the merge that ends it."""
        found = self._edges.get((token, right))
        if found is None:
            found, part, until = [], token, float("inf")
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until = self.ranks[part]
                part = self.merge(part, until)[-1 if right else 0]
            self._edges[token, right] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the tokens of these ranks may stand side by side: no merge across the seam comes before those that form them."""
        pair = left << 32 | right
        found = self._fits.get(pair)
        if found is None:
            found = not any(
                (rank := self.ranks.get(a + b)) is not None and rank < until_a and rank <= until_b
                for a, until_a in self.edge(self.tokens[left], True) for b, until_b in self.edge(self.tokens[right], False))
            if len(self._fits) < MAX_PAIRS:
                self._fits[pair] = found
        return found


class Transducer:
    """Encodes pieces of text byte by byte; see the module's description."""

    def __init__(self, vocabulary: Vocabulary, max_states: int = MAX_STATES):
        self.vocabulary, self.max_states = vocabulary, max_states
        self.lengths = {rank: len(token) for rank, token in vocabulary.tokens.items()}
        self.shift = (max(vocabulary.tokens) + 1).bit_length()
        # The beginnings of all tokens as a tree: the next node by node and byte, and what each node stands for.
        self.tree: dict[int, int] = {}
        self.nodes: list[tuple[int, int | None]] = [(0, None)]  # length, rank if it is a token
        for token, rank in vocabulary.ranks.items():
            node = 0
            for length, byte in enumerate(token, 1):
                node = self.tree.setdefault(node << 8 | byte, len(self.nodes))
                if node == len(self.nodes):
                    self.nodes.append((length, None))
            self.nodes[node] = (len(token), rank)
        self.inner = {key >> 8 for key in self.tree}
        # A state lists the unfinished tokens, the one that starts first in front: each one's node, and the rank of the
        # token before it plus 1, in one integer. A state's number is a multiple of 256.
        self.numbers: dict[tuple[int, ...], int] = {}
        self.states: list[tuple[int, ...]] = []
        # By state and byte: the next state's number, and the rank of the token that ends the text read so far, in one integer.
        self.steps: dict[int, int] = {}
        self._number((0,))

    def _number(self, state: tuple[int, ...]) -> int:
        """The state's number. When no more are kept, states share the last number, each until the next byte."""
        number = self.numbers.get(state)
        if number is None:
            if len(self.states) < self.max_states:
                number = self.numbers[state] = len(self.states) << 8
                self.states.append(state)
            else:
                number = self.max_states << 8
                self.states[self.max_states:] = [state]
        return number

    def _step(self, number: int, byte: int) -> int:
        """Reads one byte in a state that hasn't met it yet."""
        following, ended, mask = [], None, (1 << self.shift) - 1
        for open_token in self.states[number >> 8]:
            node = self.tree.get(open_token >> self.shift << 8 | byte)
            if node is None:
                continue
            before = open_token & mask
            if node in self.inner:
                following.append(node << self.shift | before)
            rank = self.nodes[node][1]
            if rank is not None and ended is None and (not before or self.vocabulary.fits(before - 1, rank)):
                ended = rank  # no other token can end here
        if ended is None:
            raise ValueError(f"the vocabulary lacks the byte {byte}")
        following.append(ended + 1)
        after = self._number(tuple(following))
        step = after << self.shift | ended
        if max(number, after) >> 8 < self.max_states:
            self.steps[number | byte] = step
        return step

    def _tokens(self, ends: list[int], at: int) -> list[int]:
        """The tokens of the first ``at`` bytes, from the token that ends at each byte."""
        out, lengths = [], self.lengths
        while at > 0:
            rank = ends[at - 1]
            out.append(rank)
            at -= lengths[rank]
        out.reverse()
        return out

    def _settled(self, ends: list[int], number: int) -> int:
        """The number of bytes whose tokens no later byte can change: up to there, all that can still follow agrees."""
        common = None
        for open_token in self.states[number >> 8]:
            seams, at = set(), len(ends) - self.nodes[open_token >> self.shift][0]
            for rank in reversed(self._tokens(ends, at)):
                seams.add(at)
                at -= self.lengths[rank]
            common = seams if common is None else common & seams
        return max(common, default=0)

    def encode(self, piece: bytes) -> list[int]:
        """The ranks of the tokens of ``piece``."""
        steps, shift, mask = self.steps, self.shift, (1 << self.shift) - 1
        number, ends, out = 0, [], []
        for at in range(0, len(piece), LOOKAHEAD):
            if at:
                settled = self._settled(ends, number)
                out += self._tokens(ends, settled)
                del ends[:settled]
            for byte in piece[at:at + LOOKAHEAD]:
                step = steps.get(number | byte) or self._step(number, byte)
                ends.append(step & mask)
                number = step >> shift
        return out + self._tokens(ends, len(ends))


class Encoder:
    """Splits a text by ``pattern`` and encodes each match; a match that is a token itself is that token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.transducer = Transducer(self.vocabulary)
        self.find = regex.compile(pattern).findall
        self.known: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        text = piece.encode()
        rank = self.vocabulary.ranks.get(text)
        ids = self.transducer.encode(text) if rank is None else [rank]
        if len(piece) <= 64 and len(self.known) < MAX_PIECES:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known, encode = self.known.get, self._piece
        for piece in self.find(text):
            ids += known(piece) or encode(piece)
        return ids

    def decode(self, ids: Sequence[int], tokens_per_step: int = 8_192) -> Iterator[str]:
        """The text in steps; bytes of a character that a step leaves unfinished wait for the next one."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        tokens, ids = self.vocabulary.tokens, np.asarray(ids)
        for at in range(0, len(ids), tokens_per_step):
            yield characters.decode(b"".join([tokens[i] for i in ids[at:at + tokens_per_step].tolist()]))
        yield characters.decode(b"", final=True)


_ENCODERS: dict[str, Encoder] = {}


def open_encoder(rank_file: str) -> Encoder:
    """The encoder of a rank file; each Python worker builds it once."""
    if rank_file not in _ENCODERS:
        _ENCODERS[rank_file] = Encoder(read_ranks(rank_file))
    return _ENCODERS[rank_file]


def round_trip(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """Encodes and decodes every text: the number of tokens, and SHA-256 digests of the ids and of the decoded bytes.

    Ids are digested as little-endian unsigned 32-bit integers; ``with_ids``
    returns them too, as ``ids``. The decoded digest equals the text's own
    for every valid text. An empty text has no tokens.
    """
    def open_worker():
        encoder = open_encoder(rank_file)

        def digests(text: bytes) -> tuple:
            ids = np.array(encoder.encode(text.decode("utf-8", "replace")), "<u4")
            decoded = hashlib.sha256()
            for part in encoder.decode(ids):
                decoded.update(part.encode())
            found = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest())
            return (*found, ids.astype(np.int32)) if with_ids else found

        return digests

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return each_text(docs, open_worker, columns + ", ids array<int>" * with_ids)
