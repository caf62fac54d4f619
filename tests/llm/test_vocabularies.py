"""Test that the word encoding cache stays bounded without evicting words in use."""

import pyarrow as pa

from viewlens.llm.vocabularies import WordEncodingCache


def test_full_cache_retains_only_words_in_current_batch():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return map(list, words)

    cache = WordEncodingCache(encode, capacity=2)
    for words in ([b"the", b"cat"], [b"the", b"dog", b"the"], [b"cat", b"the"]):
        ids, _ = cache.of(pa.array(words, pa.large_binary()))
        assert ids.tolist() == list(b"".join(words))
    assert cache_misses == [b"the", b"cat", b"dog", b"cat"]
