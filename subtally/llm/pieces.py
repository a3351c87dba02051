"""Encode texts as SentencePiece ids with a single-pass Viterbi search, and decode them.

An Aho-Corasick automaton over the pieces scans a text once. At each position, its output links list
the pieces that end there, and each one relaxes the best score for that position. The result is the
most probable segmentation, as in a unigram model.

A BPE model stores merge priorities instead of probabilities. Greedy merging yields the unique
segmentation in which every adjacent pair of pieces is unchanged when re-encoded in isolation. The
search only allows such transitions, so it reproduces SentencePiece's ids without running merges
over the text.

No Unicode normalisation is applied, and a literal U+2581 is preserved rather than read as a space.
"""

import math
import os
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from subtally.llm.documents import doc_id
from subtally.llm.tasks import Chunk, map_chunks

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# As in SentencePiece, an out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

# Much larger than the logarithm of any rank, so that ranks only break ties.
BPE_PIECE_COST = 1_000.0

# Limits for the per-task cache of encoded words: number of entries and word length.
REMEMBERED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 48

# Maximum number of entries in the per-task cache of piece adjacency checks.
REMEMBERED_PAIRS = 400_000

UNREACHABLE_SCORE = -math.inf


class Vocabulary(NamedTuple):
    """The model data required for encoding and decoding."""

    pieces: dict[
        str, tuple[int, float]
    ]  # piece text (with literal spaces) -> (id, score)
    surfaces: list[bytes]  # decoded bytes for each id
    byte_ids: list[int]  # empty if the model has no byte fallback
    unknown_id: int
    prefix: str  # prepended to every text so that the first word is tokenized like the others
    priorities: dict[str, float] | None = (
        None  # BPE merge priorities, if encoding must follow them
    )


def load_vocabulary(path: str | None = None, fewest_pieces: bool = False) -> Vocabulary:
    """Load a ``.model`` file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    With ``fewest_pieces``, BPE merges are ignored and the shortest segmentation is chosen, with
    ties broken by Zipf probability. Use this only for a language model that is not yet trained.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    pieces, surfaces, byte_ids = {}, [], []
    for piece_id in range(len(model)):
        text = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(text[1:-1], 16)]))
            byte_ids.append(piece_id)
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            surfaces.append(text.encode())
            if not model.is_unused(piece_id):
                pieces[text] = (piece_id, model.get_score(piece_id))
    priorities = None
    if all(score.is_integer() for _, score in pieces.values()):
        if not fewest_pieces:
            priorities = {text: score for text, (_, score) in pieces.items()}
        for rank, (text, (piece_id, _)) in enumerate(pieces.items(), start=1):
            pieces[text] = (piece_id, -BPE_PIECE_COST - math.log(rank))
    prefix = " " if model.encode("a", out_type=str)[0].startswith(SPACE_MARK) else ""
    byte_ids.sort(key=surfaces.__getitem__)
    return Vocabulary(pieces, surfaces, byte_ids, model.unk_id(), prefix, priorities)


def build_automaton(pieces: dict[str, tuple[int, float]]) -> tuple[list, list, list]:
    """Build the Aho-Corasick transitions, failure links and output chains. State 0 is the root.

    A chain is ``(length, piece, score, output_link)``, where ``output_link`` is the chain of the
    next shorter piece that ends at the same position, or None.
    """
    transitions: list[dict[str, int]] = [{}]
    terminals = {}
    for text, (_, score) in pieces.items():
        state = 0
        for character in text:
            state = transitions[state].setdefault(character, len(transitions))
            if state == len(transitions):
                transitions.append({})
        terminals[state] = (len(text), text, score)

    failure = [0] * len(transitions)
    outputs = [None] * len(transitions)
    queue = deque(transitions[0].values())
    while queue:
        state = queue.popleft()
        output_link = outputs[failure[state]]
        outputs[state] = (
            (*terminals[state], output_link) if state in terminals else output_link
        )
        for character, child in transitions[state].items():
            suffix = failure[state]
            while suffix and character not in transitions[suffix]:
                suffix = failure[suffix]
            failure[child] = transitions[suffix].get(character, 0)
            queue.append(child)
    return transitions, failure, outputs


def build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits a text at boundaries no piece can span.

    Every segmentation shares these boundaries. The *letters* are the most frequent character and
    all characters that co-occur with it in a piece, directly or transitively.
    """
    stripped = [piece.lstrip(" ") for piece in pieces]
    counts = Counter("".join(stripped))
    if " " in counts or not counts:
        return re.compile(r"(?s).+")
    letters, reachable = set(), {max(counts, key=counts.get)}
    while reachable != letters:
        letters = reachable
        reachable = set(
            "".join(piece for piece in stripped if not letters.isdisjoint(piece))
        )
    char_class = re.escape("".join(sorted(letters)))
    return re.compile(f" *[{char_class}]+| *[^ {char_class}]+| +")


class MergeOrder:
    """Checks which pieces can be adjacent after greedy BPE merging."""

    def __init__(self, priorities: dict[str, float]):
        self.priorities = priorities
        self.history = cache(self._history)
        self.verdicts: dict[str, dict[str | None, bool]] = defaultdict(dict)
        self.judged = 0

    def may_follow(self, previous: str | None, piece: str) -> bool:
        """Return whether BPE produces ``piece`` without merging any of it with ``previous``."""
        is_allowed = self.verdicts[piece].get(previous)
        if is_allowed is None:
            self.judged += 1
            if self.judged % REMEMBERED_PAIRS == 0:
                self.verdicts.clear()
            is_allowed = self.verdicts[piece][previous] = self._replay(previous, piece)
        return is_allowed

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge priority at each merge stage."""
        symbols, stages = list(piece), []
        while True:
            priorities = [
                self.priorities.get(left + right, UNREACHABLE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_priority = max(priorities, default=UNREACHABLE_SCORE)
            stages.append((symbols[0], symbols[-1], best_priority))
            if best_priority == UNREACHABLE_SCORE:
                return stages
            index = priorities.index(best_priority)
            symbols[index] += symbols.pop(index + 1)

    def _replay(self, previous: str | None, piece: str) -> bool:
        """Replay both merge histories in priority order, taking the leftmost merge on ties."""
        if self.history(piece)[-1][0] != piece:
            return False
        if previous is None:
            return True
        left_stages = iter(self.history(previous))
        right_stages = iter(self.history(piece))
        (_, tail, left_priority), (head, _, right_priority) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_priority = self.priorities.get(tail + head, UNREACHABLE_SCORE)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == UNREACHABLE_SCORE:
                return True
            if left_priority >= right_priority:
                _, tail, left_priority = next(left_stages)
            else:
                head, _, right_priority = next(right_stages)


class Encoder(dict):
    """Encodes texts. Also acts as a cache that maps each word to its packed ids."""

    def __init__(self, vocabulary: Vocabulary, automaton: tuple[list, list, list]):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = automaton
        scores = [score for _, score in vocabulary.pieces.values()]
        self.unknown_score = min(scores, default=0) - UNKNOWN_PENALTY
        self.may_follow = (
            vocabulary.priorities and MergeOrder(vocabulary.priorities).may_follow
        )
        self.word = build_word_pattern(vocabulary.pieces)

    def best_path(self, text: str) -> list[int]:
        """Return the ids of the best valid segmentation, preferring a longer last piece on ties."""
        transitions, failure, outputs = self.automaton
        pieces = self.vocabulary.pieces
        may_follow = self.may_follow
        state, scores, last_pieces = 0, [0.0], [None]
        for character in text:
            while state and character not in transitions[state]:
                state = failure[state]
            state = transitions[state].get(character, 0)
            best_score = (
                UNREACHABLE_SCORE
                if character in pieces
                else scores[-1] + self.unknown_score
            )
            best_piece, link = None, outputs[state]
            while link:
                length, piece, score, link = link
                score += scores[-length]
                if score > best_score and (
                    not may_follow or may_follow(last_pieces[-length], piece)
                ):
                    best_score, best_piece = score, piece
            scores.append(best_score)
            last_pieces.append(best_piece)

        ids, end = [], len(text)
        while end:
            if best_piece := last_pieces[end]:
                ids.append(pieces[best_piece][0])
                end -= len(best_piece)
            else:
                end -= 1
                ids += self._fallback(text[end])[::-1]
        return ids[::-1]

    def _fallback(self, character: str) -> list[int]:
        if not self.vocabulary.byte_ids:
            return [self.vocabulary.unknown_id]
        encoded = character.encode(errors="surrogateescape")
        return [self.vocabulary.byte_ids[byte] for byte in encoded]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.best_path(word), np.int32).tobytes()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """Return the token ids of a text, or an empty array if the text is empty."""
        prefixed = (
            self.vocabulary.prefix + text.decode(errors="surrogateescape")
            if text
            else ""
        )
        return np.frombuffer(
            b"".join(map(self.__getitem__, self.word.findall(prefixed))), np.int32
        )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.surfaces = pa.array(vocabulary.surfaces, pa.binary())

    def decode(
        self, id_lists: Sequence[Sequence[int | None] | None]
    ) -> list[bytes | None]:
        """Decode each list to text. Null and out-of-range ids decode as the unknown piece."""
        lists = pa.array(id_lists, pa.list_(pa.int64()))
        ids = lists.values.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.vocabulary.unknown_id
        )
        surfaces = self.surfaces.take(ids)
        parts = pa.ListArray.from_arrays(lists.offsets, surfaces, mask=lists.is_null())
        texts = pc.binary_join(parts, b"").to_pylist()
        prefix = self.vocabulary.prefix.encode()
        return [text and text.removeprefix(prefix) for text in texts]


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text and check that it round-trips losslessly. Does not shuffle.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``, which can only be false for a
    model without byte fallback. A null text has null ids and no tokens. Special pieces such as
    ``<s>`` are never produced: their names in a text are encoded as ordinary characters.
    """
    # The size of both broadcast tables depends only on the model, not on the corpus.
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(
        (tuple(vocabulary), build_automaton(vocabulary.pieces))
    )
    codec_cache: list = []

    def encode_chunk(chunk: Chunk) -> Iterable[tuple]:
        if not codec_cache:
            fields, automaton = broadcast_model.value
            codec_cache.extend(
                [Encoder(Vocabulary(*fields), automaton), Decoder(Vocabulary(*fields))]
            )
        encoder, decoder = codec_cache
        id_lists = [None if text is None else encoder.encode(text) for _, text in chunk]
        for (document_id, text), ids, decoded in zip(
            chunk, id_lists, decoder.decode(id_lists)
        ):
            yield document_id, ids, 0 if ids is None else len(ids), decoded == text

    texts = docs.select(doc_id(), col("text").cast("string").cast("binary"))
    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_chunks(texts, encode_chunk, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``.

    Null ``ids`` give a null text, control pieces are dropped, and out-of-range ids decode as the
    unknown piece. Invalid UTF-8 bytes, e.g. from ids truncated mid-character, become U+FFFD.
    """
    decoder = Decoder(vocabulary._replace(pieces={}))

    def decode_chunk(chunk: Chunk) -> Iterable[tuple]:
        document_ids, id_lists = zip(*chunk)
        return zip(document_ids, decoder.decode(id_lists))

    id_lists = encoded.select(doc_id(), col("ids").cast("array<long>"))
    decoded = map_chunks(id_lists, decode_chunk, "doc_id long, text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
