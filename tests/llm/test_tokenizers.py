import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from churnlens.llm.bpe import decode_ids, encode_texts, load_codec, read_vocabulary
from churnlens.llm.token_counts import PrefixCounter, count_prefix_tokens, load_counter
from odd_texts import no_docs, odd_docs

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def random_texts():
    letters = random.Random(7)
    texts = ["".join(letters.choice("ab thé  \n'stre▁🎉1,.=日") for _ in range(letters.randint(0, 60))) for _ in range(400)]
    return [*texts, "<|endoftext|>", "a<|endoftext|> b", " " * 40, "=" * 999, "we'll I'M", "<s> </s>", "\x00"]


def test_codec_equals_the_library_and_round_trips():
    texts, library, codec = random_texts(), Tokenizer.from_file(BYTES), load_codec(read_vocabulary(BYTES))
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_every_prefix_count_equals_the_library():
    library, counter = sentencepiece.SentencePieceProcessor(model_file=PIECES), load_counter(read_vocabulary(PIECES))
    texts = random_texts()[::5]
    for text, counts in zip(texts, counter.count(texts)):
        assert counts.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


def test_encoding_and_decoding_tables(odd_docs, no_docs):
    data = read_vocabulary(BYTES)
    back = decode_ids(encode_texts(odd_docs, data), data)
    want = sorted((str(r.doc_id), r.text or "") for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.text) for r in back.collect()) == want
    assert encode_texts(no_docs, data).count() == 0


@pytest.mark.parametrize("budget", [0, 3, 100])
def test_longest_prefix_within_a_budget(odd_docs, budget):
    rows = count_prefix_tokens(odd_docs, read_vocabulary(PIECES), budget, keep_prefixes=True).collect()
    for r in rows:
        assert r.n_tokens == r.prefix_tokens[-1]
        assert r.fitting_chars == max(i for i, n in enumerate(r.prefix_tokens) if n <= budget)


def test_texts_without_spaces_do_not_fill_the_memory():
    counter, pick = PrefixCounter(read_vocabulary(PIECES)), random.Random(3)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counter.table.most_held = 20_000
    for _ in range(12):
        texts = ["".join(pick.choices("abcdeé日本語", k=900)) for _ in range(5)]
        assert [int(c[-1]) for c in counter.count(texts)] == [len(library.encode(t)) for t in texts]
        assert counter.table.held < 20_000 + 2 * 5 * 901 + 1


def test_a_very_long_word_is_counted():
    counter, text = load_counter(read_vocabulary(PIECES)), "".join(random.Random(8).choices("abcdefghijklmnopqrstuvwxyz", k=30_000))
    assert counter.count([text])[0][-1] == len(sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(text))
