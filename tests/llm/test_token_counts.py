import os
import random

import pytest
from tokenizers import Tokenizer

from foldwise.llm import token_counts
from foldwise.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(path, library, monkeypatch):
    rng = random.Random(4)
    # made-up texts around word limits, contractions, special strings, capitals and odd characters
    kinds = ["aeinrst thé'sll \n\t12.,!?'", "'relvdmst ' ", "<|endoftext|> a", "ΣΑσ İIıß漢字😀é́ \x1c\x85Ɤ", "aaab", "internationalzg"]
    texts = ["".join(rng.choice(kinds[i % 6]) for _ in range(rng.choice([0, 1, 2, 3, 5, 40, 190, 600]))) for i in range(3000)]
    texts += ["", None, " ", "'r", "'re", "x'll", "'<|endoftext|>s", "a" * 5000, "the" * 3000]
    counter, want = TokenCounter.load(path), library(texts)
    assert counter.count(texts).tolist() == want
    assert [int(counter.count([t])[0]) for t in texts[-300:]] == want[-300:]
    assert counter.count([]).tolist() == []
    monkeypatch.setattr(token_counts, "MOST_CELLS", 0)  # the table starts afresh with every batch
    assert counter.count(texts).tolist() == want


def test_count_odd_rows(path, library, odd_documents, no_documents):
    rows = odd_documents.collect()
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(odd_documents, path).collect())
    counts = library([r.text for r in rows])
    assert got == sorted((str(r.doc_id), len((r.text or "").encode()), n) for r, n in zip(rows, counts))
    assert count_tokens(no_documents, path).count() == 0
