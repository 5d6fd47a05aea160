import os

import pytest
import sentencepiece
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from roadledger.llm import pieces
from tests.llm.helpers import ODD_DOCS, empty, odd

TEXTS = [d[1] or "" for d in ODD_DOCS] + ["  two  blanks ", "<s> </s> <unk>", "\0 tab\there", "▁▁ x▁y", "ｶﾞ ﬁne Ａ é ①"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library_and_spans_cover_the_text(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, begins, ends, at = pieces.PieceEncoder(model)([t.encode() for t in TEXTS])
    for i, text in enumerate(TEXTS):
        own = slice(at[i], at[i + 1])
        assert ids[own].tolist() == library.encode(text)
        assert b"".join(text.encode()[a:b] for a, b in zip(begins[own], ends[own], strict=True)) == text.encode()


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_compiled_map_normalises_like_the_library(rule, squeeze):
    library = SentencePieceNormalizer(rule_name=rule, remove_extra_whitespaces=squeeze, add_dummy_prefix=True,
                                      escape_whitespaces=True)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = pieces.Normaliser(spec)
    for text in TEXTS:
        normal, source = own(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(source) == len(normal) + 1 and (source[1:] >= source[:-1]).all()


def test_encoding_a_table_and_decoding(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode(odd(spark), model, decoded="again")
    found = encoded.withColumn("column", pieces.decode(encoded["pieces.ids"], model)).collect()
    assert len(found) == len(ODD_DOCS)
    for row in found:
        ids = library.encode(row.text or "")
        assert row.pieces.ids == ids
        assert row.again == row.column == library.decode(ids)
    assert pieces.encode(empty(spark), model).count() == 0
    with pytest.raises(ValueError):
        pieces.encode(odd(spark), model, into="SIZE")
