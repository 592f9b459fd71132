"""A byte-level BPE tokenizer compiled into two deterministic transducers.

``PreTokenizer`` marks the word boundaries defined by the tokenizer's pattern. ``MergeCounter``
reads the marked bytes, and each of its transitions emits the number of tokens it finalizes.
"""

import json
from enum import IntEnum
from itertools import accumulate, pairwise, product

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from sitesift.llm.prefix_scan import START

# Sentinel bytes for end of text and special tokens. Neither occurs in valid UTF-8.
END_BYTE, SPECIAL_BYTE = 0xFE, 0xFF
# Flag added to the first byte of a word.
NEW_WORD = 0x100
CUT_HERE, CUT_BEFORE = 1, 2

# The letters in the contractions 's 't 'm 'd, 're 've and 'll have dedicated classes.
CharClass = IntEnum(
    "Char", "END SPACE BLANK DIGIT OTHER QUOTE LETTER STMD RV E L", start=0
)
SplitState = IntEnum(
    "After", "WORD SPACE BLANK DIGIT OTHER LETTER QUOTE QUOTE_RV QUOTE_L", start=START
)
_CHAR_CLASS_OVERRIDES = (
    {" ": CharClass.SPACE, "'": CharClass.QUOTE, "e": CharClass.E, "l": CharClass.L}
    | dict.fromkeys("stmd", CharClass.STMD)
    | dict.fromkeys("rv", CharClass.RV)
)
_CONTRACTIONS = {
    (SplitState.QUOTE, CharClass.STMD): SplitState.WORD,
    (SplitState.QUOTE, CharClass.RV): SplitState.QUOTE_RV,
    (SplitState.QUOTE, CharClass.L): SplitState.QUOTE_L,
    (SplitState.QUOTE_RV, CharClass.E): SplitState.WORD,
    (SplitState.QUOTE_L, CharClass.L): SplitState.WORD,
}
_UNKNOWN = 255


def _split_transition(state: SplitState, char: CharClass) -> tuple[SplitState, int]:
    """Return the next state and flags for the word boundaries this character confirms."""
    if (state, char) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char], 0
    if state in (SplitState.QUOTE_RV, SplitState.QUOTE_L):
        next_state, boundary_flags = _split_transition(SplitState.LETTER, char)
        return next_state, boundary_flags | CUT_BEFORE
    if state == SplitState.QUOTE:
        return _split_transition(SplitState.OTHER, char)
    if char == CharClass.END:
        return SplitState.WORD, CUT_HERE
    if char in (CharClass.SPACE, CharClass.BLANK):
        return SplitState[char.name], (
            0 if state in (SplitState.SPACE, SplitState.BLANK) else CUT_HERE
        )
    non_letter_states = {
        CharClass.DIGIT: SplitState.DIGIT,
        CharClass.OTHER: SplitState.OTHER,
        CharClass.QUOTE: SplitState.OTHER,
    }
    run_state = non_letter_states.get(char, SplitState.LETTER)
    if state == run_state:
        return run_state, 0
    if state == SplitState.SPACE:
        return run_state, CUT_BEFORE
    boundary_flags = CUT_HERE | CUT_BEFORE if state == SplitState.BLANK else CUT_HERE
    return SplitState.QUOTE if char == CharClass.QUOTE else run_state, boundary_flags


class PreTokenizer:
    """Transducer for the pre-tokenizer pattern that maps character classes to word boundaries."""

    def __init__(self):
        table = np.array(
            [_split_transition(*pair) for pair in product(SplitState, CharClass)],
            np.uint8,
        )
        self._states, self._cuts = table.T.copy()
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def step(
        self, states: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = states * len(CharClass) + classes
        return self._states.take(indices), self._cuts.take(indices)

    def classes(self, data: bytes) -> np.ndarray:
        """Return the class of each character. The two sentinel bytes decode to lone surrogates."""
        text = data.decode(errors="surrogateescape")
        code_points = np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNKNOWN]
        ).tolist():
            self._classes[code_point] = _classify_char(chr(code_point))
        return self._classes.take(code_points)


def _classify_char(char: str) -> CharClass:
    """Classify a character using the tokenizer's own pattern, since Unicode versions can differ."""
    if "\ud800" <= char <= "\udfff":
        return CharClass.END
    if char in _CHAR_CLASS_OVERRIDES:
        return _CHAR_CLASS_OVERRIDES[char]
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"a": CharClass.LETTER, "1": CharClass.DIGIT, "\n": CharClass.BLANK}
    return next(
        (kind for s, kind in samples.items() if len(split(s + char)) == 1),
        CharClass.OTHER,
    )


class MergeCounter:
    """Transducer for the BPE merge rules that maps marked bytes to token counts.

    A state is the suffix of the current word whose tokenization may still change with later
    bytes. The full transducer is far too large to build, so transitions are compiled lazily
    and cached in a fixed-size table.
    """

    _TABLE_BITS = 22
    _STATE_BITS = 22
    _COUNT_BITS = 9
    _MOST_STATES = 500_000

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._growing = {token[:n] for token in tokens for n in range(len(token))}
        self._forget()

    def _forget(self) -> None:
        self._pending, self._state_of, self._known_ends = [b""], {b"": START}, {}
        self._table = np.full(1 << self._TABLE_BITS, -1, np.int64)

    def trim(self) -> None:
        """Reset the caches if they exceed the size limit. Only call this between scans."""
        if len(self._pending) + len(self._known_ends) > 2 * self._MOST_STATES:
            self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states * (2 * NEW_WORD) + symbols
        slots = (keys * 0x9E3779B1 >> 10) & ((1 << self._TABLE_BITS) - 1)
        entries = self._table.take(slots)
        misses = np.flatnonzero(
            entries >> (self._STATE_BITS + self._COUNT_BITS) != keys
        )
        if len(misses):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in missing_keys.tolist()])
            entries[misses] = self._table[slots[misses]] = compiled[inverse]
        next_states = (entries >> self._COUNT_BITS) & ((1 << self._STATE_BITS) - 1)
        return next_states, entries & ((1 << self._COUNT_BITS) - 1)

    def _compile(self, key: int) -> int:
        """Build a table entry that packs the key, next state and token count into one integer."""
        state, symbol = divmod(key, 2 * NEW_WORD)
        pending = self._pending[state]
        byte = symbol % NEW_WORD
        count = 0
        if symbol >= NEW_WORD:
            pending, count = b"", self._token_ends(pending).bit_count() - 1
        if byte in (END_BYTE, SPECIAL_BYTE):
            count += byte == SPECIAL_BYTE
        else:
            pending, n_finalized = self._settle(pending + bytes([byte]))
            count += n_finalized
        next_state = self._state_of.setdefault(pending, len(self._pending))
        if next_state == len(self._pending):
            self._pending.append(pending)
        return (key << self._STATE_BITS | next_state) << self._COUNT_BITS | count

    def _settle(self, word: bytes) -> tuple[bytes, int]:
        """Return the pending suffix of ``word`` and the number of finalized tokens before it.

        For any continuation, the token containing the next byte starts where the rest of the word
        is a token prefix, and the bytes before that position are merged independently. The token
        boundaries shared by all such leading substrings are therefore final.
        """
        final_ends = self._token_ends(word)
        for start in range(len(word)):
            if word[start:] in self._growing:
                final_ends &= self._token_ends(word[:start])
        return word[final_ends.bit_length() - 1 :], final_ends.bit_count() - 1

    def _token_ends(self, word: bytes) -> int:
        """Apply the merges to ``word`` and return a bitmask of token boundaries, including position 0."""
        if word not in self._known_ends:
            parts = [word[n : n + 1] for n in range(len(word))]
            no_merge_rank = len(self._ranks)
            while ranks := [
                self._ranks.get(pair, no_merge_rank) for pair in pairwise(parts)
            ]:
                if (min_rank := min(ranks)) == no_merge_rank:
                    break
                idx = ranks.index(min_rank)
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            self._known_ends[word] = sum(
                1 << n for n in accumulate(map(len, parts), initial=0)
            )
        return self._known_ends[word]


def read_byte_bpe(tokenizer_json: str) -> tuple[list[tuple[bytes, bytes]], list[bytes]]:
    """Parse the merges and special tokens from a ``tokenizers`` JSON definition.

    Raises ``ValueError`` unless the tokenizer is plain byte-level BPE.
    """
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("only byte-level BPE without normalization can be compiled")
    # The file stores printable bytes as is and maps the rest to consecutive code points from U+0100.
    printable = {ord(char) for char in ByteLevel.alphabet()}
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = dict(enumerate(non_printable, 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return merges, [token["content"].encode() for token in added_tokens]
