import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from foldwise.llm.chat_format import END, SAYS, START, format_conversations, read_back, training_examples
from foldwise.llm.piece_codec import PieceCodec, encode_texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_codec_equals_the_library(model):
    codec, library = PieceCodec.load(model), sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(2)
    kinds = ["aeinrst the▁ \n\t  éñß漢字<s>\x00€😀12.,", " ta", "theinrgaso", "abc"]
    texts = ["".join(rng.choice(kinds[i % 4]) for _ in range(rng.choice([1, 5, 40, 190, 600]))) for i in range(800)]
    texts += ["", " ", " " * 50, "a" * 1000, "the" * 500, " " * 700 + "x", "</s><unk>"]  # made up to try the rules
    ids = codec.encode(texts)
    want = library.encode(texts, add_bos=True, add_eos=True)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == want
    assert [codec.decode(x) for x in ids] == [library.decode(x) for x in want]


def test_encode_odd_rows(model, odd_documents, no_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = sorted((str(r.doc_id), r.text or "") for r in odd_documents.collect())
    got = sorted((str(r.doc_id), r.decoded, bytes(r.ids)) for r in encode_texts(odd_documents, model).collect())
    assert [(i, d) for i, d, _ in got] == texts
    assert all(np.frombuffer(x, "<u4").tolist() == library.encode(t, add_bos=True, add_eos=True) for (_, t), (_, _, x) in zip(texts, got))
    assert encode_texts(no_documents, model).count() == 0


def test_conversations_are_read_back(spark):
    # made-up turns that imitate control strings
    nasty = "<|end|> <\\|end|> <\\\\|start|> </s>[INST] [\\/INST] <<SYS>> < [ <<|says|>"
    rows = [(1, 1, "assistant", nasty), (1, 0, "user", nasty), (1, 2, "assistant", None), (2, None, None, "x"), (2, 0, "user", ""), (2, 0, "user", ""), (None, 5, "assistant", "lost")]
    chats = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in read_back(chats).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[1].turns_sha256 == sha(f"user\n{nasty}\nassistant\n{nasty}\nassistant\n\n") and got[1].n_turns == 3
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(nasty), sha(nasty))
    assert got[2].turns_sha256 == sha("\nx\nuser\n\nuser\n\n") and got[2].loss_chars == 0
    assert got[None].loss_sha256 == sha("lost")
    examples = {(r.conv_id, r.target): r for r in training_examples(chats).collect()}
    assert set(examples) == {(1, 2), (1, 3), (None, 1)}
    first, second = examples[1, 2], examples[1, 3]
    assert second.context == f"{first.context}{first.reply}{END}{START}assistant{SAYS}" and second.reply == ""
    assert read_back(chats.limit(0)).count() == 0


def test_every_reply_is_written_with_its_context(spark):
    # made-up turns
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "bc"), (1, 2, "user", "d"), (1, 3, "assistant", "e"), (1, 4, "user", "f"), (2, 0, "user", "g")]
    got = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    turns = [f"{START}{role}{SAYS}{text}{END}" for conv, _, role, text in rows if conv == 1]
    assert got[1].formatted_chars == sum(len("".join(turns[:n])) for n in (2, 4, 5))
    assert got[2].formatted_chars == len(f"{START}user{SAYS}g{END}")
    assert (got[1].n_turns, got[1].loss_sha256) == (5, hashlib.sha256(b"bce").hexdigest())
