"""Cache token ids so that each distinct word is tokenized once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 40 * 2**20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``. Executors do not need the file."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WordCache:
    """Caches token ids by word. When full, it evicts everything except the words from the latest call."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], batch_words: int = 20_000
    ) -> None:
        """``encode`` is called with sorted batches of at most ``batch_words`` distinct words."""
        self._encode = encode
        self._batch_words = batch_words
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def ids_of_texts(self, words: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text ``i`` is ``words[text_offsets[i]:text_offsets[i + 1]]``."""
        encoded = words.dictionary_encode()
        ids = self._ids_of_distinct(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _ids_of_distinct(self, words: pa.Array) -> pa.ListArray:
        index_chunks, id_chunks = [], []
        is_miss = np.ones(len(words), bool)
        matches = pc.index_in(
            pa.chunked_array(
                [cached_words for cached_words, _ in self._known], words.type
            ),
            value_set=words,
        )
        for _, ids in self._known:
            indices = matches[: len(ids)].combine_chunks()
            matches = matches[len(ids) :]
            index_chunks.append(indices.drop_null().to_numpy())
            id_chunks.append(ids.filter(indices.is_valid()))
            is_miss[index_chunks[-1]] = False

        miss_indices = np.flatnonzero(is_miss)
        miss_indices = miss_indices[
            pc.sort_indices(words.take(miss_indices)).to_numpy()
        ]
        for start in range(0, len(miss_indices), self._batch_words):
            index_chunks.append(miss_indices[start : start + self._batch_words])
            batch = words.take(index_chunks[-1])
            decoded_words = [
                word.decode(errors="replace") for word in batch.to_pylist()
            ]
            id_chunks.append(pa.array(self._encode(decoded_words), TOKEN_IDS_TYPE))
            self._known.append((batch, id_chunks[-1]))

        if not id_chunks:
            return pa.array([], TOKEN_IDS_TYPE)
        ids = pa.concat_arrays(id_chunks).take(np.argsort(np.concatenate(index_chunks)))
        if (
            sum(
                cached_words.nbytes + cached_ids.nbytes
                for cached_words, cached_ids in self._known
            )
            > CACHE_BYTES
        ):
            self._known = [(words, ids)]
        return ids
