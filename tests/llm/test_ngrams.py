import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from transitloom.llm.ngrams import hash_character_ngrams

NGRAM_SIZES = range(1, 9)


def reference_ngrams(
    texts: list[str], size: int, within_words: bool
) -> list[tuple[int, str]]:
    normalized_texts = [re.sub("[ ,\n]+", " ", f" {text.lower()} ") for text in texts]
    ngrams = [
        (text_index, text[i : i + size])
        for text_index, text in enumerate(normalized_texts)
        for i in range(len(text) - size + 1)
    ]
    return [
        (text_index, ngram)
        for text_index, ngram in ngrams
        if not (within_words and " " in ngram[1:-1])
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.text("aAbé🙂 ,\n", max_size=20), min_size=1, max_size=4), st.booleans()
)
def test_hashed_features_map_one_to_one_to_ngrams(texts, within_words):
    for size, (text_indices, features) in zip(
        NGRAM_SIZES,
        hash_character_ngrams(pa.array(texts), NGRAM_SIZES, 31, within_words),
        strict=True,
    ):
        expected = reference_ngrams(texts, size, within_words)
        ngrams = [ngram for _, ngram in expected]
        assert text_indices.tolist() == [text_index for text_index, _ in expected]
        assert len(set(zip(ngrams, features))) == len(set(ngrams)) == len(set(features))
