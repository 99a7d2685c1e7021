"""A byte-level BPE vocabulary that encodes by dynamic programming over prefixes instead of applying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes. So of all
tokens that a prefix ends with, exactly one is compatible with the last token of the preceding prefix. An automaton
enumerates the candidates, the compatible one is stored for each prefix, and backtracking recovers the encoding.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from outfall.llm.arrays import strings_to_buffers, to_list_array, buffers_to_strings
from outfall.llm.segments import pre_tokens

# Encoding stays vectorized while at least this many pre-tokens remain, or none has more than this many bytes left.
_LOCKSTEP = 64
_NO_MERGE_RANK = np.iinfo(np.int32).max


class SuffixAutomaton:
    """An Aho-Corasick automaton that matches every token that is a suffix of the bytes read so far.

    ``longest[state]`` is the longest match and ``shorter[token]`` the next longest. All 256 bytes must be tokens.
    """

    def __init__(self, tokens: Mapping[bytes, int], size: int):
        prefixes = sorted(
            {text[:end] for text in tokens for end in range(len(text) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        fallback = [0] * len(prefixes)
        longest = [-1] * len(prefixes)
        self.shorter = np.full(size, -1, np.int32)
        for state, prefix in enumerate(prefixes[1:], 1):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            fallback[state] = states[suffix]
            longest[state] = tokens.get(prefix, longest[fallback[state]])
            if prefix in tokens:
                self.shorter[tokens[prefix]] = longest[fallback[state]]
        self.fallback = np.array(fallback)
        self.longest = np.array(longest, np.int32)
        self.edges = pd.Index(
            [-1, *(states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:])]
        )

    def advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the next state for each pair of state and input byte."""
        next_states = self.edges.get_indexer(states << 8 | data)
        unmatched = np.flatnonzero(next_states < 0)
        states = states[unmatched]
        while len(unmatched):
            states = self.fallback[states]
            next_states[unmatched] = targets = self.edges.get_indexer(
                states << 8 | data[unmatched]
            )
            unmatched = unmatched[targets < 0]
            states = states[targets < 0]
        return next_states

    @cached_property
    def _edge_table(self) -> dict[int, int]:
        return {edge: state for state, edge in enumerate(self.edges.tolist())}

    def advance_one(self, state: int, byte: int) -> int:
        """Return the next state after reading one byte."""
        while state << 8 | byte not in self._edge_table:
            state = self.fallback.item(state)
        return self._edge_table[state << 8 | byte]


class Vocabulary:
    """Lookup tables for a tokenizer. They take a few megabytes and are serialized with the tasks that use them."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        texts = {token: text for text, token in tokens.items()}
        texts |= {token: text.encode() for text, token in special_tokens.items()}
        self.specials = dict(special_tokens)
        self.size = max(texts) + 1
        self.texts = pa.array(
            [texts.get(token, b"") for token in range(self.size)], pa.binary()
        )
        self.length = pc.binary_length(self.texts).to_numpy()

        rules = np.array(
            [
                (tokens[left], tokens[right], tokens[left + right])
                for left, right in merges
            ],
            np.int64,
        )
        left, right, merged = rules.reshape(-1, 3).T
        self.merges = pd.Index(left * self.size + right)
        self.rank, self.left, self.right = np.full((3, self.size), -1, np.int32)
        self.rank[merged], self.left[merged], self.right[merged] = (
            np.arange(len(merged)),
            left,
            right,
        )
        if (
            len(set(merged)) < len(merged)
            or (
                np.maximum(self.rank[left], self.rank[right]) >= self.rank[merged]
            ).any()
        ):
            raise ValueError(
                "Each token must come from one merge, listed after the merges of its parts."
            )
        if not all(bytes([byte]) in tokens for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        reachable = {token for text, token in tokens.items() if len(text) == 1}
        for rule in rules[self._compatible(left, right, self.rank[merged])].tolist():
            if rule[0] in reachable and rule[1] in reachable:
                reachable.add(rule[2])
        self.automaton = SuffixAutomaton(
            {texts[token]: token for token in reachable}, self.size
        )

    @classmethod
    def from_json(cls, content: str) -> "Vocabulary":
        """Parse the contents of a Hugging Face ``tokenizer.json``, ignoring its truncation and padding settings."""
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        unsupported = [
            config.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += [
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ]
        unsupported += [
            token.get(key)
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        # The format stores printable bytes as is and maps the rest, in order, to code points starting at U+0100.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_bytes = {
            text: text.translate(byte_decoder).encode("latin-1")
            for text in model["vocab"]
            if text not in special_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        tokens = {data: model["vocab"][text] for text, data in token_bytes.items()}
        return cls(
            tokens,
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            special_tokens,
        )

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limit`` would cross its boundary.

        Undoes the merges that formed the two tokens, latest first. At each step, the pair at the boundary would have
        been merged if its rank is lower than that of the merge that consumed one of its tokens.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            rank = self.merges.get_indexer(left.astype(np.int64) * self.size + right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self.rank[left]
            right_rank = self.rank[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~crosses_boundary & (undo_left | (right_rank >= 0)))
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self.right[left], left)[active]
            right = np.where(undo_left, right, self.left[right])[active]
            pending = pending[active]
        return is_compatible

    @cached_property
    def _merge_table(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.merges.tolist())}

    def _compatible_one(self, left: int, right: int) -> bool:
        rank_limit = _NO_MERGE_RANK
        while (
            self._merge_table.get(left * self.size + right, _NO_MERGE_RANK)
            >= rank_limit
        ):
            left_rank = self.rank.item(left)
            right_rank = self.rank.item(right)
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self.right.item(left)
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self.left.item(right)
            else:
                return True
        return False

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the last token in the encoding of the pre-token prefix ending at that byte."""
        last_tokens = np.empty(len(data), np.int32)
        pos, end, depth = offsets[:-1], offsets[1:], 0
        prefix = state = np.zeros(len(pos), np.int64)
        while len(pos) >= _LOCKSTEP or len(pos) and (end - pos).max() <= _LOCKSTEP:
            depth += 1
            # Process one representative per distinct prefix, so shared prefixes are only encoded once.
            prefix, distinct_prefixes = pd.factorize(prefix << 8 | data[pos])
            representative = np.empty(len(distinct_prefixes), np.int64)
            representative[prefix] = np.arange(len(pos))
            prefix_pos = pos[representative]
            next_states = self.automaton.advance(
                state[representative], data[prefix_pos]
            )
            token = self.automaton.longest[next_states]
            pending = np.flatnonzero(self.length[token] < depth)
            while len(pending := pending[self.length[token[pending]] > 1]):
                candidate = token[pending]
                previous = last_tokens[prefix_pos[pending] - self.length[candidate]]
                pair_codes, pairs = pd.factorize(
                    previous.astype(np.int64) * self.size + candidate
                )
                pending = pending[
                    ~self._compatible(
                        *np.divmod(pairs, self.size),
                        np.full(len(pairs), _NO_MERGE_RANK),
                    )[pair_codes]
                ]
                token[pending] = self.automaton.shorter[token[pending]]
            last_tokens[pos] = token[prefix]
            active = np.flatnonzero(pos + 1 < end)
            pos = pos[active] + 1
            end = end[active]
            prefix = prefix[active]
            state = next_states[prefix]
        for start, stop, current_state in zip(
            (pos - depth).tolist(), end.tolist(), state.tolist(), strict=True
        ):
            last_tokens[start:stop] = self._finish_one(
                data[start:stop].tobytes(),
                last_tokens[start : start + depth].tolist(),
                current_state,
            )
        return last_tokens

    def _finish_one(self, text: bytes, last_tokens: list[int], state: int) -> list[int]:
        """Complete ``last_tokens`` for one very long pre-token in a scalar loop, avoiding per-byte array overhead."""
        is_compatible = cache(self._compatible_one)
        automaton = self.automaton
        for end in range(len(last_tokens), len(text)):
            state = automaton.advance_one(state, text[end])
            token = automaton.longest.item(state)
            while (
                prev_end := end - self.length.item(token)
            ) >= 0 and not is_compatible(last_tokens[prev_end], token):
                token = automaton.shorter.item(token)
            last_tokens.append(token)
        return last_tokens

    def encode_pre_tokens(self, pre_token_texts: pa.Array) -> pa.ListArray:
        """Encode each pre-token as a list of token ids. Pre-tokens must be non-empty."""
        data, offsets = strings_to_buffers(pre_token_texts)
        last_tokens = self._last_tokens(data, offsets)
        for text, token in self.specials.items():
            last_tokens[
                offsets[1:][
                    pc.equal(pre_token_texts, text).to_numpy(zero_copy_only=False)
                ]
                - 1
            ] = token

        is_token_end = np.zeros(len(data), bool)
        start = offsets[:-1]
        pos = offsets[1:] - 1
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self.length[last_tokens[pos]]
            active = pos >= start
            start, pos = start[active], pos[active]
        token_ends = np.flatnonzero(is_token_end)
        return to_list_array(last_tokens[token_ends], token_ends.searchsorted(offsets))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        segments = pre_tokens(texts, list(self.specials))
        ids = self.encode_pre_tokens(segments.distinct).take(segments.codes)
        return to_list_array(ids.values, ids.offsets.to_numpy()[segments.offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        data, offsets = strings_to_buffers(self.texts.take(valid_ids).fill_null(b""))
        row_offsets = ids.offsets.to_numpy()
        texts = buffers_to_strings(
            data, offsets[row_offsets - row_offsets[0]], pa.binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
