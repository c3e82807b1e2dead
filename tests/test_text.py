"""Tests for synonym augmentation and text encoders. All complaint texts here are synthetic."""

import math
import re

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tests.support import physical_plan, collect_vectors
from wardlight.functions.text import normalize_text
from wardlight.jobs import prepare
from wardlight.operators.cleaning import build_clean_text_exprs
from wardlight.operators.embedding import (
    ContextEncoder,
    HashingEncoder,
    SentenceEncoder,
    TextEncoder,
    embed_texts,
)
from wardlight.plans import features
from wardlight.sources.tables import create_local_dataframe, read_table

THESAURUS = [
    (1, "n", "pain"),
    (1, "n", "ache"),
    (2, "n", "Pain"),
    (2, "n", "sore_spot"),
    (3, "v", "pain"),
    (3, "v", "hurt"),
    (4, "n", "bleeding"),
    (4, "n", "hemorrhage"),
    (5, "v", "bleeding"),
    (5, "v", "oozing"),
]


@pytest.fixture
def thesaurus(spark):
    return create_local_dataframe(
        spark, THESAURUS, "sense_id bigint, word_class string, lemma string"
    )


def encode(spark, encoder, texts):
    df = create_local_dataframe(spark, enumerate(texts), "id int, text string")
    return collect_vectors(encoder.encode(df, "text", "features"), "id")


def test_augmentation_only_replaces_tokens_with_synonyms(spark, any_dir):
    synonyms = {
        row.token: row.synonyms
        for row in features.synonym_candidates(spark, any_dir).collect()
    }
    rows = features.augment_complaints(spark, any_dir).collect()
    for row in rows:
        if row.level <= 3:
            assert (row.augmented, row.eligible, row.replaced) == (
                row.complaint_clean,
                0,
                0,
            )
            continue
        tokens = row.complaint_clean.split()
        assert (
            row.eligible
            == sum(bool(synonyms[token]) for token in tokens)
            >= row.replaced
        )
        pattern = " ".join(
            f"(?:{'|'.join(map(re.escape, [token, *synonyms[token]]))})"
            for token in tokens
        )
        assert re.fullmatch(pattern, row.augmented)
        assert (row.replaced == 0) == (row.augmented == " ".join(tokens))
    eligible_count = sum(row.eligible for row in rows)
    assert (
        abs(sum(row.replaced for row in rows) - 0.3 * eligible_count)
        <= 2 * math.sqrt(eligible_count) + 1
    )


def test_augment_by_word_class_covers_all_labelled_records(spark, tiny_dir):
    by_class_pdf, baseline_pdf = (
        query(spark, tiny_dir).toPandas().set_index("record_id").sort_index()
        for query in (features.augment_by_word_class, features.augment_complaints)
    )
    assert by_class_pdf.complaint_clean.equals(baseline_pdf.complaint_clean)
    assert (
        by_class_pdf.eligible <= baseline_pdf.eligible
    ).all() and by_class_pdf.replaced.sum() > 0


@pytest.mark.parametrize(
    "query", [features.embed_visit_text, features.embed_text_pretrained]
)
def test_text_embeddings_have_unit_norm_and_reflect_token_overlap(
    spark, awkward_dir, query
):
    pdf = query(spark, awkward_dir).toPandas()
    vector_by_text = {}
    for prefix in ("complaint", "diagnosis"):
        for text, vector in zip(
            pdf[f"{prefix}_clean"], pdf[f"{prefix}_vector"], strict=True
        ):
            assert (
                np.array_equal(vector_by_text.setdefault(text, vector), vector)
                and len(vector) == 384
            )
    token_sets = [set(text.split()) for text in vector_by_text if text.split()]
    vectors = np.stack(
        [vector for text, vector in vector_by_text.items() if text.split()]
    )
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    similarities = vectors @ vectors.T
    has_overlap = np.array(
        [[bool(left & right) for right in token_sets] for left in token_sets]
    )
    is_different = np.array(
        [[left != right for right in token_sets] for left in token_sets]
    )
    assert (
        similarities[has_overlap & is_different].mean()
        > similarities[~has_overlap].mean() + 0.1
    )
    assert (similarities[is_different] > 1 - 1e-6).mean() < 0.001


def test_context_encoder_gives_paraphrases_high_similarity(spark, out):
    pairs = [
        ("belly ache", "gastritis"),
        ("stomach pain", "gastritis"),
        ("twisted ankle", "sprain"),
    ] * 30
    visits_df = create_local_dataframe(
        spark, pairs, "complaint_clean string, diagnosis_clean string"
    )
    encoder = ContextEncoder.pretrain(visits_df, f"{out}/words")
    belly, stomach, ankle, unseen = encode(
        spark, encoder, ["belly ache", "stomach pain", "twisted ankle", "hiccup"]
    )
    assert belly @ stomach > 0.9 and belly @ ankle < 0.2
    assert np.linalg.norm(unseen) == pytest.approx(1)
    assert not encode(spark, encoder, ["", " "]).any()


@pytest.mark.parametrize("common_words", [3, 100])
def test_embed_texts_sums_word_vectors_without_shuffling_embeddings(
    spark, out, monkeypatch, common_words
):
    pairs = [
        ("belly ache ache", "gastritis"),
        ("belly pain", "acute gastritis"),
        ("twisted ankle", "sprain"),
    ]
    schema = "complaint_clean string, diagnosis_clean string"
    encoder = ContextEncoder.pretrain(
        create_local_dataframe(spark, pairs, schema), f"{out}/words", width=16
    )
    monkeypatch.setattr(
        "wardlight.operators.embedding.COMMON_WORD_BYTES", common_words * 16 * 4
    )
    monkeypatch.setattr("wardlight.operators.joins.BROADCAST_ROWS", 0)
    embedded_df = embed_texts(
        create_local_dataframe(spark, [*pairs, ("", "hiccup sprain")] * 70, schema),
        encoder,
    )
    plan = physical_plan(embedded_df)
    assert "Exchange" not in plan[: plan.rindex("ArrowEvalPython")] and (
        "Join" in plan
    ) == (common_words == 3)

    word_vectors = dict(
        spark.read.parquet(encoder.path).select("word", "vector").collect()
    )
    actual_pdf = embedded_df.toPandas()
    for prefix in ("complaint", "diagnosis"):
        texts = actual_pdf[f"{prefix}_clean"].tolist()
        sums = [
            sum((word_vectors.get(word, 0) for word in text.split()), np.zeros(16))
            for text in texts
        ]
        combined = 0.02 * encode(spark, HashingEncoder(16), texts) + sums
        expected = combined / np.linalg.norm(combined, axis=1, keepdims=True).clip(
            min=1e-30
        )
        np.testing.assert_allclose(
            np.stack(actual_pdf[f"{prefix}_vector"]), expected, atol=1e-7
        )


def test_pretrained_encoder_ranks_paraphrases_of_held_out_complaints_highest(
    spark, data_dir, out
):
    train_df = (
        read_table(spark, data_dir, "ed_visits")
        .where("record_id % 2 = 0")
        .selectExpr(*build_clean_text_exprs())
    )
    prepare.pretrain_word_vectors(
        train_df, read_table(spark, data_dir, "thesaurus"), out
    )
    augmented_df = features.augment_complaints(spark, data_dir).where(
        "replaced > 0 AND record_id % 2 = 1"
    )
    pairs = sorted(
        augmented_df.selectExpr("complaint_clean", normalize_text("augmented"))
        .distinct()
        .collect()
    )

    def compute_ranking_accuracy(encoder):
        vectors = encode(spark, encoder, [text for pair in pairs for text in pair])
        similarities = vectors[::2] @ vectors[1::2].T
        return np.mean(similarities.diagonal()[:, None] > similarities)

    pretrained_accuracy = compute_ranking_accuracy(
        prepare.load_pretrained_encoder(spark, out)
    )
    assert (
        pretrained_accuracy > 0.95
        and pretrained_accuracy > compute_ranking_accuracy(HashingEncoder())
    )


@pytest.mark.parametrize(
    "encoder",
    [HashingEncoder(16), ContextEncoder("words"), SentenceEncoder("model", 8, 4)],
)
def test_encoder_settings_round_trip(spark, out, encoder):
    encoder.save(spark, f"{out}/settings.json")
    assert TextEncoder.load(spark, f"{out}/settings.json") == encoder


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_protobuf_message(*fields):
    """Encode (field number, int or bytes value) pairs as a protobuf message."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_onnx_lookup_model(embeddings):
    """Build a serialized ONNX model that looks up each token's hidden state in an embedding matrix."""

    def encode_value_info(name, element_type):
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    node = encode_protobuf_message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    weights = encode_protobuf_message(
        (1, embeddings.shape[0]),
        (1, embeddings.shape[1]),
        (2, 1),
        (8, b"table"),
        (9, embeddings.tobytes()),
    )
    graph = encode_protobuf_message(
        (1, node),
        (2, b"g"),
        (5, weights),
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"states", 1)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


@pytest.fixture
def sentence_model(tmp_path):
    """Return the path to a stub pretrained model that one-hot encodes each token."""
    tokenizer = Tokenizer(
        models.WordLevel({"[UNK]": 0, "[CLS]": 1, "chest": 2, "pain": 3}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_onnx_lookup_model(np.eye(4, 384, dtype=np.float32))
    )
    return str(tmp_path)


def test_sentence_encoder_does_not_truncate_long_texts(spark, sentence_model):
    texts = ["chest pain", "pain " * 8 + "chest", "chest pain"]
    vectors = encode(spark, SentenceEncoder(sentence_model, window=4), texts)
    counts = np.array([[0, 1, 1, 1], [0, 3, 1, 8], [0, 1, 1, 1]])
    np.testing.assert_allclose(
        vectors[:, :4],
        counts / np.linalg.norm(counts, axis=1, keepdims=True),
        atol=1e-6,
    )


def test_session_config_selects_sentence_model(spark, tiny_dir, sentence_model):
    session = spark.newSession()
    session.conf.set(features.SENTENCE_MODEL_SETTING, sentence_model)
    row = (
        features.embed_text_pretrained(session, tiny_dir)
        .where("complaint_clean = 'chest pain'")
        .first()
    )
    assert row.encoder == "sentence"
    assert row.complaint_vector[:4] == pytest.approx([0, 3**-0.5, 3**-0.5, 3**-0.5])
