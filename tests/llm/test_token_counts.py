"""Chunked token counts equal those of the whole text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from playtrail.llm.token_counts import TOKENIZER_FILE, WordCounts, count_in_chunks, encoder, longest_special, token_counts


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, TOKENIZER_FILE)


# Made-up texts: words, scripts without spaces, emoji, combining marks, digits and special strings.
PIECES = ["don't", " ", "  \n", "internationalisation", "ÉCOLE", "éà", "日本語テキスト", "🎉🎉👩‍👩‍👧", "1234567",
          "<|endoftext|>", "<|endof", "!!??", "ΣΑΣ", "각각", "각", "x", "'s", "aaaa"]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("chunk,overlap", [(40, 5), (64, 16), (300, 60)])
def test_chunks_give_the_count_of_the_whole_text(tokenizer_file, file, chunk, overlap):
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_file), file))
    encode, rng = encoder(tokenizer), random.Random(chunk)
    for _ in range(150):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 200)))
        assert count_in_chunks(text, encode, longest_special(tokenizer), chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False)), text


@pytest.mark.parametrize("text", ["a" * 5000, "ab" * 3000, " " * 4000, "🎉" * 2000, "日" * 3000, "́" * 3000])
def test_texts_without_any_boundary(tokenizer_file, text):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert count_in_chunks(text, encoder(tokenizer), longest_special(tokenizer), 200, 20) == \
        len(tokenizer.encode(text, add_special_tokens=False))


def test_counts_by_word(tokenizer_file):
    tokenizer, rng = Tokenizer.from_file(tokenizer_file), random.Random(5)
    spaces = [" ", "\n", "\t", "\u00a0", "\u2028", "\x1c", "\x85", " \u0301"]
    texts = ["".join(rng.choices(PIECES + spaces * 2, k=rng.randint(0, 60))) for _ in range(2000)]
    assert WordCounts(tokenizer).of(texts) == [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_odd_rows(make_docs, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    long = "Überall dasselbe Wort, again and again. " * 400
    rows = [(1, None), (2, ""), (3, "Hello <|endoftext|> world"), (4, long), (4, long), (None, "x y"), (5, " \n\t")]
    docs = make_docs(rows, extra="n_tokens,n_bytes")
    got = sorted(tuple(r) for r in token_counts(docs, tokenizer_file, limit=100, chunk_chars=1000, overlap_chars=50)
                 .fillna(-1, ["doc_id"]).collect())
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False))
    assert got == sorted((-1 if i is None else i, len((t or "").encode()), count(t), count(t) > 100) for i, t in rows)
    assert token_counts(docs.limit(0), tokenizer_file).count() == 0
