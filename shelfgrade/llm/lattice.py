"""SentencePiece segmentation lattices with Viterbi decoding and n-best search.

Scores are stored as integer multiples of `SCORE_UNIT`, so sums and ties are exact.

All pieces ending at a position are suffixes of the longest one. A lattice therefore stores only that piece
instead of explicit edges, and uses constant memory per byte regardless of how many pieces overlap.
"""

from bisect import insort_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfgrade.llm.batches import unflatten_bytes, flatten_bytes, sizes_to_offsets

SCORE_UNIT = 1e-6
NO_DETOUR = np.iinfo(np.int64).max

_SPACE_MARK = "▁"
_FALLBACK_PENALTY = 10.0
_CHARACTER_SIZES = (1, 2, 3, 4)
_UNREACHED = np.iinfo(np.int64).min // 2
# Below this many active chunks, a per-chunk Python loop is faster than a vectorized step.
_SMALL_BATCH_CHUNKS = 32


class Vocabulary:
    """A model's pieces as byte strings, with their scores and a lookup trie.

    The model's Unicode normalization is not applied to input text. Unigram scores are log probabilities.
    BPE models only provide ranks, so their log probabilities are derived from Zipf's law.
    Out-of-vocabulary characters are encoded as byte pieces, or as the unknown token if the model has no
    byte pieces or ``byte_fallback`` is disabled.
    """

    def __init__(self, model_file: str, byte_fallback: bool = True):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = [_piece_to_bytes(model, piece) for piece in ids]

        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        self.unknown = model.unk_id()
        self.byte_pieces = np.array(
            [piece for piece in ids if byte_fallback and model.is_byte(piece)], np.int32
        )
        # Append one unknown-token entry per UTF-8 character width after the model's own pieces.
        self.ids = np.array([*ids, *[self.unknown] * len(_CHARACTER_SIZES)], np.int32)
        self.sizes = np.array([*map(len, surfaces), *_CHARACTER_SIZES])

        scores = np.array([model.get_score(piece) for piece in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(
            len(self.ids), round((scores.min() - _FALLBACK_PENALTY) / SCORE_UNIT)
        )
        self.scores[normal_ids] = np.round(scores / SCORE_UNIT)
        self._build_trie({piece: surfaces[piece] for piece in normal_ids})

        tails, offsets = flatten_bytes(
            pa.array(
                [surfaces[piece].decode()[1:] for piece in normal_ids], pa.string()
            )
        )
        #: Suffix link for each piece: the longest piece that is a proper suffix of it, or -1.
        self.shorter = np.full(len(self.ids), -1)
        self.shorter[normal_ids] = np.where(
            np.diff(offsets) > 0, self.longest_pieces(tails, offsets)[offsets[1:]], -1
        )

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        """Build a trie rooted at -1. Each transition is keyed by ``node << 8 | byte``; its index is the child node."""
        transitions: dict[int, int] = {}
        piece_by_node = {}
        # Whether two bytes can be adjacent within a piece or a UTF-8 character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for piece, surface in pieces.items():
            node = -1
            for byte in surface:
                node = transitions.setdefault(node << 8 | byte, len(transitions))
            piece_by_node[node] = piece
            self.joins[list(surface[:-1]), list(surface[1:])] = True
        self.steps = pd.Index(list(transitions))
        # The last entry is a sentinel for missing transitions (index -1).
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries between adjacent bytes that no piece can span."""
        return ~self.joins.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position without crossing an offset, or the fallback piece."""
        end = np.flatnonzero(data & 0xC0 != 0x80)
        longest = np.append(-1, self._fallbacks(data, end)).astype(np.int32)
        is_inside = np.ones(len(data) + 1, bool)
        is_inside[offsets] = False
        node = np.full(len(end), -1)
        while len(end):
            node = self.steps.get_indexer(node << 8 | data[end])
            end = end + 1
            piece = self.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            longest[end[matched]] = piece[matched]
            active = np.flatnonzero((node >= 0) & is_inside[end])
            node, end = node[active], end[active]
        return longest

    def _fallbacks(self, data: np.ndarray, char_starts: np.ndarray) -> np.ndarray:
        if len(self.byte_pieces):
            return self.byte_pieces[data]
        char_start_by_byte = np.repeat(
            char_starts, np.diff(char_starts, append=len(data))
        )
        return len(self.surfaces) + np.arange(len(data)) - char_start_by_byte

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, including the model's prefix."""
        data, offsets = flatten_bytes(self.surfaces.take(ids.flatten()))
        return unflatten_bytes(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )


class Lattice:
    """Lattices for a batch of text chunks, scored by a forward Viterbi pass. A node is the position after a byte."""

    def __init__(self, vocabulary: Vocabulary, chunks: pa.Array):
        data, offsets = flatten_bytes(chunks)
        self._vocabulary = vocabulary
        self._offsets = offsets
        self._longest = vocabulary.longest_pieces(data, offsets)
        # Per node: the last piece of its best path, that path's score, and the best score via any other piece.
        self._choice = self._longest.copy()
        self._forward, self._runner_up = np.full((2, len(data) + 1), _UNREACHED)
        arrays = (
            self._longest,
            self._forward,
            vocabulary.shorter,
            vocabulary.sizes,
            vocabulary.scores,
        )
        self._views = tuple(map(memoryview, arrays))
        self._viterbi()

        path = self._trace_back()
        path_offsets = np.searchsorted(path, offsets, "right")
        runner_up = self._runner_up[path]
        margins = np.where(
            runner_up == _UNREACHED, NO_DETOUR, self._forward[path] - runner_up
        )
        ids = vocabulary.ids[self._choice[path]]
        # Store ids as binary because Arrow's take is faster on binary arrays than on list arrays.
        self._best = unflatten_bytes(ids, path_offsets * ids.itemsize)
        #: Per chunk: the best path's score and its margin over the second-best path.
        self.best_score = self._forward[offsets[1:]]
        self.detour = np.minimum.reduceat(margins, path_offsets[:-1])

    def best_ids(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best path's token ids for a sequence of chunks, and each chunk's offset into them."""
        data, offsets = flatten_bytes(self._best.take(chunks))
        ids = data.view(self._vocabulary.ids.dtype)
        return ids, offsets // ids.itemsize

    def search(
        self, chunks: Sequence[int], n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the n-best paths through a sequence of chunks as ``(loss, token ids per chunk)``, best first.

        Runs backward A* search with the forward scores as an exact heuristic, so only states on the next
        best path are expanded. Each state on the agenda represents a distinct path, so the agenda can be
        pruned to the number of paths still needed.
        """
        prefix_scores = [0, *accumulate(self.best_score[chunks].tolist())]
        agenda = [(0, len(chunks), None, 0, None)]
        while agenda:
            loss, chunk_pos, node, score, suffix = agenda.pop(0)
            if node is None and chunk_pos == 0:
                yield loss, self._read_off(suffix, len(chunks))
                n_best -= 1
                continue
            if node is None:
                chunk_pos -= 1
                node = self._offsets.item(chunks[chunk_pos] + 1)
            target_score = prefix_scores[-1] - prefix_scores[chunk_pos] - score
            for piece, source, edge_score, total in self._edges(
                self._offsets.item(chunks[chunk_pos]), node
            ):
                if len(agenda) < n_best or target_score - total < agenda[-1][0]:
                    # Break ties in LIFO order so that tied states cannot prevent a path from completing.
                    state = (
                        target_score - total,
                        chunk_pos,
                        source,
                        score + edge_score,
                        (chunk_pos, piece, suffix),
                    )
                    insort_left(agenda, state, key=itemgetter(0))
                    del agenda[n_best:]

    def _read_off(self, suffix: tuple | None, n_chunks: int) -> list[list[int]]:
        ids = [[] for _ in range(n_chunks)]
        while suffix:
            chunk_pos, piece, suffix = suffix
            ids[chunk_pos].append(self._vocabulary.ids.item(piece))
        return ids

    def _edges(
        self, start: int, node: int
    ) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield a node's incoming edges as ``(piece, source node, edge score, best path score via the edge)``.

        The source is None if the piece begins at ``start``, the start of its chunk.
        """
        longest, forward, suffix_links, sizes, scores = self._views
        piece = longest[node]
        while piece >= 0:
            source, score = node - sizes[piece], scores[piece]
            yield (
                (piece, source, score, forward[source] + score)
                if source > start
                else (piece, None, score, score)
            )
            piece = suffix_links[piece]

    def _viterbi(self) -> None:
        """Run the forward pass across all chunks, finishing the longest few individually. Ties favor longer pieces."""
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        depth = 1
        while len(starts) >= _SMALL_BATCH_CHUNKS:
            self._score_together(starts + depth, depth)
            is_active = starts + depth < ends
            starts = starts[is_active]
            ends = ends[is_active]
            depth = depth + 1
        best_piece, forward, runner_up = map(
            memoryview, (self._choice, self._forward, self._runner_up)
        )
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            for node in range(start + depth, end + 1):
                best = second_best = _UNREACHED
                for piece, _, _, total in self._edges(start, node):
                    if total > best:
                        best_piece[node], best, second_best = piece, total, best
                    elif total > second_best:
                        second_best = total
                forward[node], runner_up[node] = best, second_best

    def _score_together(self, nodes: np.ndarray, depth: int) -> None:
        """Run one vectorized Viterbi step for nodes at the same depth in their chunks."""
        vocabulary = self._vocabulary
        pieces = self._longest[nodes]
        while len(nodes):
            sizes = vocabulary.sizes[pieces]
            best_scores = self._forward[nodes]
            totals = vocabulary.scores[pieces] + self._forward[nodes - sizes] * (
                sizes < depth
            )
            self._runner_up[nodes] = np.maximum(
                self._runner_up[nodes], np.minimum(best_scores, totals)
            )
            self._forward[nodes] = np.maximum(best_scores, totals)
            improved = np.flatnonzero(totals > best_scores)
            self._choice[nodes[improved]] = pieces[improved]
            pieces = vocabulary.shorter[pieces]
            active = np.flatnonzero(pieces >= 0)
            nodes, pieces = nodes[active], pieces[active]

    def _trace_back(self) -> np.ndarray:
        """Backtrack and return the nodes on each chunk's best path, in ascending order."""
        sizes = self._vocabulary.sizes
        on_path = np.zeros(len(self._choice), bool)
        starts = self._offsets[:-1]
        nodes = self._offsets[1:]
        while len(nodes) >= _SMALL_BATCH_CHUNKS:
            on_path[nodes] = True
            nodes = nodes - sizes[self._choice[nodes]]
            is_active = nodes > starts
            starts = starts[is_active]
            nodes = nodes[is_active]
        for start, node in zip(starts.tolist(), nodes.tolist(), strict=True):
            while node > start:
                on_path[node] = True
                node -= sizes.item(self._choice.item(node))
        return np.flatnonzero(on_path)


def _piece_to_bytes(model: SentencePieceProcessor, piece: int) -> bytes:
    if model.is_byte(piece):
        return bytes([int(model.id_to_piece(piece)[1:-1], 16)])
    if model.is_control(piece) or model.is_unknown(piece):
        return model.decode([piece]).encode()
    return model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
