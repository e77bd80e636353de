import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from foldcensus.llm.batches import rebatch_by_key
from foldcensus.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpus import to_lowercase_bytes


@given(st.lists(st.none() | st.text("aAbé \t\n\0\xa0", max_size=60), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [to_lowercase_bytes(text).split() for text in texts]
    assert [len(words.of(i)) for i in range(len(texts))] == list(map(len, expected))
    flat_words = [word for text in expected for word in text]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(
        pa.array(["«ÉTÉ», “No.1”—漢字x!", "été no 1 漢 字 x"])
    )
    assert len(words.of(0)) == 6
    assert list(words.of(0)) == list(words.of(1))


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
