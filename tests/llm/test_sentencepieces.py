"""Encoding against the tokenizer library itself, and spans against the original text."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from fundlens.llm import sentencepieces
from fundlens.llm.sentencepieces import Codec

TEXTS = ["", " ", "  a  b ", "▁", "▁▁ a ▁ ", "a\0b", "\t\n x", "<s></s><0x41>", "é́ 𝔘𝔫 ① ﬁ が", "a" * 50_000, "word " * 4000]


@pytest.fixture(scope="module")
def model():
    return sentencepieces.read_model(sentencepieces.default_model())


def test_ids_and_spans(spark, model):
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t, 1, "s") for i, t in enumerate([*TEXTS, None, None])] + [(None, "a", 1, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long, start string").repartition(3)
    texts = {row[0]: row[1] or "" for row in rows}
    found = sentencepieces.encode_documents(docs, sentencepieces.default_model()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id]
        assert row.ids == whole.encode(text, add_eos=True)
        data = text.encode()
        assert b"".join(data[i:j] for i, j in zip(row.start, row.stop)) == data
    digests = sentencepieces.piece_digests(docs, sentencepieces.default_model()).collect()
    assert all(row.covered_bytes == len(texts[row.doc_id].encode()) for row in digests)
    assert sentencepieces.piece_digests(docs.where("false"), sentencepieces.default_model()).isEmpty()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nfkc_cf"])
def test_character_maps(model, rule):
    """Models with a character map and white-space rules normalise as the library does."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.ParseFromString(rules)
    own, whole = Codec(proto.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(2)
    signs = ["a", "é", " ", "  ", "①", "ﬁ", "が", "　", "\t", "½", "ﷺ", "A", "Å", "​", "▁"]
    for text in [*TEXTS, *("".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(1000))]:
        assert own.normalise(text).text.decode() == whole.normalize(text)
        assert own.encode(text).ids == whole.encode(text, add_eos=True)


def test_spans_of_replaced_characters(model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nfkc").serialized_normalizer_spec())
    text, start, stop = Codec(proto.SerializeToString()).normalise(" ﬁx  Å ")
    assert text.decode() == "▁fix▁Å"
    # The ligature stands at 1:4, and the letter with its ring at 7:10.
    assert start.tolist() == [1, 1, 1, 1, 1, 4, 5, 5, 5, 7, 7]
    assert stop.tolist() == [1, 1, 1, 4, 4, 5, 6, 6, 6, 10, 10]
