import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhub.llm.pieces import PieceEncoder, encode_pieces, piece_digests

TEXTS = [
    None, "", " ", "   ", "a", " leading and  double  blanks ", "line\nbreaks\r\n\ttabs", "<s> </s> <0x0A> <unk>",
    "漢字かな 🙂🙂 naïve Ünïcode", "▁ ▁▁x", "aaaaaaaaaaaaaaaaaaaaaaaa", "word " * 4000, "x1" * 3000, "same", "same",
]


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


def test_ids_and_texts_equal_the_librarys(documents, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = encode_pieces(documents(TEXTS), model).collect()
    digests = {r.doc_id: r for r in piece_digests(documents(TEXTS), model).collect()}
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "")
        assert (r.ids, r.n_tokens, r.decoded) == (ids, len(ids), library.decode(ids) if ids else "")
        d = digests[r.doc_id]
        assert d.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert d.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("the and in er ing  \n.,"), st.characters(exclude_categories=["Cs"]))))
def test_agenda_equals_the_library(encoder, text):
    normal = encoder.library.normalize(text)
    assert encoder.encode_part(normal) == encoder.library.encode(text)


def test_no_documents(documents, model):
    assert piece_digests(documents([]), model).collect() == []
