"""Byte-level BPE vocabulary and merge algorithm (Sennrich et al., 2016).

Within each pre-tokenized piece, the lowest-ranked adjacent pair is merged repeatedly until no merge
rule applies. Ties resolve to the leftmost pair.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from firmtrail.llm.batches import to_list_array, to_byte_buffer, lengths_to_offsets

NO_TOKEN = -1
NO_RANK = np.iinfo(np.int32).max
# Maximum piece length in bytes per bucket. Each bucket is merged as one matrix, with a row per piece.
WIDTHS = (8, 12, 16, 24, 64, 256)


class Vocabulary:
    """Tokens indexed by id, and merge rules that map a pair of ids to its rank and merged id.

    With `whole_pieces`, a piece that matches a token encodes to it even if no merges produce it.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Mapping[tuple[int, int], tuple[int, int]],
        whole_pieces: bool,
    ):
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = pd.Index([left << 32 | right for left, right in merges], np.int64)
        ranks, merged_ids = np.array(list(merges.values()), np.int32).reshape(-1, 2).T
        self._ranks = np.append(ranks, np.int32(NO_RANK))
        self._result_of = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._result_of[ranks] = merged_ids

        whole_piece_ids = np.array(
            sorted(id_to_token) if whole_pieces else [], np.int32
        )
        n_subtokens = (
            self.merge(self.tokens.take(whole_piece_ids)).value_lengths().to_numpy()
        )
        self.unreachable_ids = whole_piece_ids[n_subtokens > 1]

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return the token ids of each piece."""
        bucket_idx = np.searchsorted(WIDTHS, np.diff(to_byte_buffer(pieces)[1]))
        merged = [
            self._merge_side_by_side(pieces.filter(bucket_idx == i), width)
            for i, width in enumerate(WIDTHS)
        ]
        long_pieces = pieces.filter(bucket_idx == len(WIDTHS)).to_pylist()
        merged.append(
            pa.array(map(self._merge_by_heap, long_pieces), pa.list_(pa.int32()))
        )
        inverse_order = np.empty(len(pieces), np.int64)
        inverse_order[np.argsort(bucket_idx.astype(np.uint8), kind="stable")] = (
            np.arange(len(pieces))
        )
        return pa.concat_arrays(merged).take(inverse_order)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _merge_side_by_side(self, pieces: pa.Array, width: int) -> pa.ListArray:
        """Apply vectorized merges, one per active row per iteration. Each row ends in a sentinel."""
        data, offsets = to_byte_buffer(pieces)
        shape = len(pieces), width + 1
        cells = np.flatnonzero(np.arange(shape[1]) < np.diff(offsets)[:, None])
        ids = np.full(shape[0] * shape[1], NO_TOKEN, np.int32)
        ids[cells] = self._byte_ids[data]
        ranks = np.full(len(ids), NO_RANK, np.int32)
        ranks[cells] = self._rank(ids[cells], ids[cells + 1])
        next_links = np.arange(1, len(ids) + 1, dtype=np.int32)
        prev_links = next_links - 2

        active_rows = np.arange(shape[0])
        while len(active_rows):
            pos = active_rows * shape[1] + ranks.reshape(shape).take(
                active_rows, axis=0
            ).argmin(axis=1)
            mergeable = np.flatnonzero(ranks[pos] != NO_RANK)
            active_rows = active_rows[mergeable]
            pos = pos[mergeable]
            prev_pos = prev_links[pos].astype(np.intp)
            removed_pos = next_links[pos].astype(np.intp)
            next_pos = next_links[removed_pos].astype(np.intp)
            merged_ids = self._result_of[ranks[pos]]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                merged_ids,
                NO_TOKEN,
                NO_RANK,
            )
            next_links[pos], prev_links[next_pos] = next_pos, pos
            ranks[prev_pos] = self._rank(ids[prev_pos], merged_ids)
            ranks[pos] = self._rank(merged_ids, ids[next_pos])
        token_pos = np.flatnonzero(ids != NO_TOKEN)
        return to_list_array(
            ids[token_pos],
            lengths_to_offsets(np.bincount(token_pos // shape[1], minlength=shape[0])),
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge a single piece of any length in O(n log n) time using a min-heap."""
        byte_ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = [*self._rank(byte_ids[:-1], byte_ids[1:]).tolist(), NO_RANK, NO_RANK]
        ids = [*byte_ids.tolist(), NO_TOKEN]
        next_links = list(range(1, len(ids) + 1))
        prev_links = list(range(-1, len(ids) - 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_links[pos]
            next_pos = next_links[removed_pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                int(self._result_of[rank]),
                NO_TOKEN,
                NO_RANK,
            )
            next_links[pos], prev_links[next_pos] = next_pos, pos
            for left, right in pairwise((prev_links[pos], pos, next_pos)):
                pair, ranks[left] = ids[left] << 32 | ids[right], NO_RANK
                if pair in self._pairs:
                    ranks[left] = int(self._ranks[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids if token_id != NO_TOKEN]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a Hugging Face tokenizers `.json` file or, for any other suffix, a tiktoken rank file.

    The file only needs to exist on the driver. Special tokens are treated as ordinary text.
    """
    path = Path(path)
    return (
        _read_json_vocabulary(path)
        if path.suffix == ".json"
        else _read_tiktoken_vocabulary(path)
    )


def _read_tiktoken_vocabulary(path: Path) -> Vocabulary:
    """Read a tiktoken file. Two tokens merge if their concatenation is a token; its id is the rank."""
    fields = path.read_bytes().split()
    ids = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    merges = {
        (ids[token[:split]], ids[token[split:]]): (rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    }
    return Vocabulary(ids, merges, whole_pieces=True)


def _read_json_vocabulary(path: Path) -> Vocabulary:
    config = json.loads(path.read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )
    if not is_plain_bpe:
        raise ValueError(f"{path.name} is not plain byte-level BPE.")

    # The format stores printable bytes as is and maps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    vocab = model["vocab"]
    ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {
        (vocab[left], vocab[right]): (rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    return Vocabulary(ids, merges, whole_pieces=bool(model.get("ignore_merges")))
