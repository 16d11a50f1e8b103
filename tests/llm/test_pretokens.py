import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedwright import SpecError
from feedwright.llm import batches
from feedwright.llm.pretokens import CachedEncoder, cut, require_pretoken_consistency
from feedwright.llm.terms import word_hashes
from tests.llm.corpus import edge_case_text_strategy, generate_text


def get_pretokens(texts: pa.Array) -> list[list[str]]:
    pretokenized = cut(texts)
    pretokens = list(pretokenized.strings()[pretokenized.codes])
    return [
        pretokens[start:end]
        for start, end in zip(pretokenized.offsets, pretokenized.offsets[1:])
    ]


@given(
    st.lists(edge_case_text_strategy, min_size=2, max_size=5),
    st.sampled_from([pa.string(), pa.large_string()]),
)
def test_pretokens_concatenate_to_original_text(texts, string_type):
    assert (
        list(map("".join, get_pretokens(pa.array(texts, string_type)[1:]))) == texts[1:]
    )


def test_whitespace_attaches_to_next_word():
    assert get_pretokens(pa.array(["a  b,\nc\xa0 d "])) == [
        ["a", "  b,", "\nc\xa0 d", " "]
    ]


def test_rejects_tokenizer_that_crosses_pretoken_boundaries():
    with pytest.raises(SpecError):
        require_pretoken_consistency(lambda text: [len(text)], lambda text: [len(text)])


@given(st.lists(st.text("abAB1é É.\n“”«\xa0", max_size=60), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    hashes, offsets = word_hashes(pa.array(texts))
    assert list(offsets[1:] - offsets[:-1]) == list(map(len, words))
    all_words = [word for doc_words in words for word in doc_words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_character():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(word_hashes(pa.array([" ".join(words)]))[0])) == len(words)


def test_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["", "abcd", "efgh", "x" * 50, "", "ij", "klmnopqrs", "t"]
    parts = [
        part["text"].to_pylist()
        for part in batches.slices([pa.record_batch({"text": texts})])
    ]
    assert sum(parts, []) == texts
    assert all(len("".join(part[:-1])) < 10 for part in parts)


def test_cache_respects_size_limit_and_retains_most_used_entries():
    calls = Counter()
    encoder = CachedEncoder(
        lambda pretoken: calls.update([pretoken]) or list(pretoken.encode()),
        cache_bytes=2000,
    )
    for seed in range(20):
        text = generate_text(seed) + " " + "x" * 5000
        assert bytes(encoder(pa.array([text]))[0].tolist()) == text.encode()
        assert encoder._cache.nbytes <= 2000
    assert calls[" the"] == 1
