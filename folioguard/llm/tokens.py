"""Turning batches of texts into token ids inside a task."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from folioguard.llm.words import to_list_array, split_words

# A task forgets the ids of its words when it has met this many.
MAX_CACHED_WORDS = 600_000
_LATIN_CODE_POINTS = range(0x180)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PROBE_TEXT = " The Quick  fox,\tit's 42.\nÉtude A, b. \r\n(Zinc) 3,5 x.y Fin."


class BatchTokenizer:
    """Gives a tokenizer's ids, without special tokens around them, for many texts at once.

    A vocabulary that drops white space and case, and keeps letters apart from punctuation, gives a word the same ids
    wherever it stands. Each distinct word is then tokenized only once, which is several times faster. Whether that
    holds is tried out on a probe; any other vocabulary gets the texts as they are.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spellings = self._tokenizer.model, self._latin_spellings()
        self._plain_letters = frozenset(map(chr, self._spellings))
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self.reuses_words = self._by_words(probe).equals(self._by_texts(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of one or more texts, none of them null."""
        return self._by_words(texts) if self.reuses_words else self._by_texts(texts)

    def _by_texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return to_list_array(
            [np.array(encoding.ids) for encoding in encodings], np.int32
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        if len(self._known) > MAX_CACHED_WORDS:
            self._forget()
        words = split_words(_normalize_texts(texts))
        known = len(self._known)
        numbered = pa.concat_arrays([self._known, words.vocabulary]).dictionary_encode()
        learnt = pa.array(
            map(
                self._word_ids,
                numbered.dictionary[known:].to_numpy(zero_copy_only=False),
            ),
            _TOKEN_IDS_TYPE,
        )
        self._known, self._ids = numbered.dictionary, pa.concat_arrays(
            [self._ids, learnt]
        )
        per_word = self._ids.take(numbered.indices[known:]).take(words.codes)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(np.cumsum([0, *words.counts])), per_word.values
        )

    def _word_ids(self, word: str) -> list[int]:
        if self._plain_letters.issuperset(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _latin_spellings(self) -> dict[int, str]:
        """What the tokenizer's first steps make of each Latin letter, so that a word of letters can skip them."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if normalizer is None or splitter is None or any(map(str.isalpha, added)):
            return {}

        def prepared(word: str) -> list[str]:
            return [
                piece
                for piece, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(word)
                )
            ]

        alone = {
            code: "".join(prepared(chr(code)))
            for code in _LATIN_CODE_POINTS
            if chr(code).isalpha()
        }
        return {
            code: spelt
            for code, spelt in alone.items()
            if prepared(f"a{chr(code)}a") == [f"a{spelt}a"]
        }

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Write "Word," as "word ,". Only ASCII letters between ASCII neighbours are touched."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    codes = np.frombuffer(byte_buffer, np.uint8)[offsets[0] : offsets[-1]].copy()

    capitals = np.flatnonzero(codes[1:-1] - np.uint8(ord("A")) < 26) + 1
    codes[
        capitals[_is_space(codes[capitals - 1]) & (codes[capitals + 1] < 128)]
    ] += ord("a") - ord("A")
    marks = np.flatnonzero((codes[1:-1] == ord(".")) | (codes[1:-1] == ord(","))) + 1
    marks = marks[
        (codes[marks - 1] - np.uint8(ord("a")) < 26) & _is_space(codes[marks + 1])
    ]

    offsets = offsets - offsets[0]
    buffers = offsets + np.searchsorted(marks, offsets), np.insert(
        codes, marks, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == ord(" ")) | (codes == ord("\n"))
